"""Data-quality, cleaning, linking, demographic, profile and annotation jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.dates import month_key
from creditlens.functions.text import clean_name
from creditlens.operators import annotations as an
from creditlens.operators import cleaning as cl
from creditlens.operators import demographics as dm
from creditlens.operators import indicators as ind
from creditlens.operators import linking as lk
from creditlens.operators import merchants as mr
from creditlens.operators import profiles as pf
from creditlens.operators import tabulate as tb
from creditlens.operators.reshape import WAN, in_units, percent_text, pivot_measures
from creditlens.sources.tables import read_table

# Order status texts and the names of their pivot columns: finished, cancelled, other
# and awaiting shipment.
STATUS_LABELS = {"已完成": "finished", "已取消": "cancelled", "其他": "other", "待发货": "awaiting_shipment"}

AS_OF = dt.date(2019, 8, 1)

# Numeric measures of an order line that the column profile describes.
LINE_MEASURES = ("unit_price", "order_num", "send_num", "receive_num", "pay_amt")


def _t(spark, root, name):
    return read_table(spark, root, name)


# ------------------------------------------------------------ profiling ----

def run_missing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of nulls per column over all rows, listing only columns that have some."""
    return tb.missing_rates(_t(spark, root, "trade_lines"))


def run_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each non-null value, most frequent first."""
    return tb.value_counts(_t(spark, root, "trade_lines"), "order_status")


def run_describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75 (interpolated) and max per column."""
    return tb.describe_columns(_t(spark, root, "trade_lines"), list(LINE_MEASURES))


def run_check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Key values that have a null part or occur in more than one row, with their row counts."""
    return tb.key_violations(_t(spark, root, "trade_lines"), ["order_id", "line_no"])


def run_distinct_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers per product category, counting a missing buyer as one more value."""
    lines = _t(spark, root, "trade_lines").where(F.col("category").isNotNull())
    return lines.groupBy("category").agg(tb.distinct_count_with_null("company_id").alias("buyers"))


def run_category_status_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Long-form cross-tab of non-null (rows, cols) pairs with row, column and grand totals."""
    return tb.crosstab_with_margins(_t(spark, root, "trade_lines"), "category", "order_status",
                                    F.count("*"), "lines")


def run_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every extra copy of a repeated row: a row seen k times appears k - 1 times."""
    return tb.duplicate_rows(_t(spark, root, "bank_repayments"))


def run_approx_buyers_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per order month (HyperLogLog++, 1% standard error)."""
    lines = _t(spark, root, "trade_lines").where(F.col("company_id").isNotNull() & F.col("order_time").isNotNull())
    return lines.groupBy(month_key("order_time").alias("month")).agg(
        F.approx_count_distinct("company_id", 0.01).alias("buyers"))


def run_approx_order_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amount (values that occur)."""
    o = mr.orders(_t(spark, root, "trade_lines")).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    return o.agg(q.alias("_q")).select(*[F.col("_q")[i].cast("double").alias(name)
                                         for i, name in enumerate(("p50", "p90", "p99"))])


# ------------------------------------------------------------- cleaning ----

def run_clean_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw buyer name with its cleaned form for matching."""
    names = _t(spark, root, "trade_lines").select("buyer_name").where(F.col("buyer_name").isNotNull()).distinct()
    return names.select("buyer_name", clean_name("buyer_name").alias("clean_name"))


def run_drop_test_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Drop rows whose name contains the test-account marker; null names are kept."""
    return cl.drop_test_accounts(_t(spark, root, "finance_requests")).select(
        "company_name", "order_id", "request_amt", "request_time", "loan_status", "loan_amt")


def run_active_whitelist(spark: SparkSession, root: str) -> DataFrame:
    """Active (status 0), signed (sign_status 0) grants, one per company with the highest limit."""
    return cl.active_whitelist(_t(spark, root, "credit_grants"))


def run_id_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Birth date, gender and age of each distinct owner id."""
    return dm.id_demographics(_t(spark, root, "merchants"), AS_OF)


def run_scan_file_date(spark: SparkSession, root: str) -> DataFrame:
    """Date of each company extract, taken from the first eight-digit run of its path."""
    from creditlens.sources.files import file_date
    files = _t(spark, root, "merchants").select("batch_file").distinct()
    return files.select("batch_file", file_date("batch_file").alias("file_date"))


# -------------------------------------------------------------- linking ----

def _companies(spark, root):
    return cl.current_companies(_t(spark, root, "merchants"))


def run_credited_companies(spark: SparkSession, root: str) -> DataFrame:
    """Every grant row with its company's city and certificate (null when unknown)."""
    return lk.credited_companies(_t(spark, root, "credit_grants"), _companies(spark, root))


def run_borrower_companies(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct borrower, through its grants, to distinct companies; borrowers without grant kept."""
    return lk.borrower_companies(_t(spark, root, "bank_loans"), _t(spark, root, "credit_grants"),
                                 _companies(spark, root))


def run_customer_master(spark: SparkSession, root: str) -> DataFrame:
    """Full outer link of borrowers, grants and companies with presence flags."""
    return lk.customer_master(_t(spark, root, "bank_loans"), _t(spark, root, "credit_grants"),
                              _t(spark, root, "merchants"))


def run_audit_zero_limit(spark: SparkSession, root: str) -> DataFrame:
    """Borrowers who took loans although a grant gives them a zero limit."""
    return lk.audit_zero_limit(_t(spark, root, "credit_grants"), _t(spark, root, "bank_loans"))


def run_audit_unlisted_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose borrower has no grant with a non-null limit."""
    return lk.audit_unlisted_loans(_t(spark, root, "bank_loans"), _t(spark, root, "credit_grants"))


def run_audit_missing_company(spark: SparkSession, root: str) -> DataFrame:
    """(borrower, company) links whose company has no company record."""
    return lk.audit_missing_company(_t(spark, root, "bank_loans"), _t(spark, root, "credit_grants"),
                                    _t(spark, root, "merchants"))


# --------------------------------------------------------- demographics ----

def run_repayments_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Payments per borrower gender and source, with each gender's share of all payments."""
    return dm.repayments_by_gender(_t(spark, root, "bank_repayments"))


def run_age_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Principal by whole age with cumulative share, and the youngest age past the threshold."""
    return dm.age_pareto(_t(spark, root, "bank_repayments"), AS_OF)


def run_age_band_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per borrower age band: principal, normal and compensated payments, shares, compensation rate."""
    return dm.age_band_risk(_t(spark, root, "bank_repayments"), AS_OF)


# ------------------------------------------------------------- profiles ----

def run_company_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trade indicators by cleaned buyer name (test accounts removed)."""
    return pf.company_profile(_t(spark, root, "trade_lines"), AS_OF)


def run_category_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trade indicators by category; breadth counts distinct companies; no trailing or gaps."""
    return pf.category_profile(_t(spark, root, "trade_lines"))


def run_industry_average_row(spark: SparkSession, root: str) -> DataFrame:
    """Append an industry row: earliest first time, latest last time, plain mean (4 dp) of the rest."""
    return pf.industry_average_row(pf.company_profile(_t(spark, root, "trade_lines"), AS_OF), "company_name")


def run_reconcile_financed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Financed orders against the order ledger: missing, cancelled, or worth less than was lent."""
    return pf.reconcile_financed_orders(_t(spark, root, "finance_requests"), _t(spark, root, "trade_lines"))


def run_loan_application_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per company: first and last request, counts by status and the completion rate (4 dp)."""
    return pf.loan_application_funnel(_t(spark, root, "finance_requests"))


def run_loan_overdue_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per company on settled or overdue loans: principal, mean rate, penalty, and penalty share."""
    return pf.loan_overdue_profile(_t(spark, root, "finance_requests"))


def run_loan_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per company: mean loans (0 dp) and amount (2 dp) per active week and per active month."""
    return pf.loan_activity(_t(spark, root, "finance_requests"))


def run_daily_vs_industry(spark: SparkSession, root: str) -> DataFrame:
    """One company's daily finished amount and count beside the mean of buyers active that day."""
    return pf.daily_vs_industry(_t(spark, root, "trade_lines"))


# ------------------------------------------------------- buyer measures ----

def _buyer(spark, root, groups, cols):
    lines = _t(spark, root, "trade_lines")
    return ind.trade_indicators(lines, "company_id", AS_OF, groups).select("company_id", *cols)


def run_trade_span(spark, root):
    """First and last order time of each buying company over all its lines."""
    return _buyer(spark, root, ["span"], ["first_tran_time", "last_tran_time"])


def run_status_counts(spark, root):
    """Lines with a status, cancelled lines and finished lines per buying company."""
    return _buyer(spark, root, ["status"], ["order_count", "order_cancel_count", "order_finish_count"])


def run_cancelled_amount(spark, root):
    """Total payment on cancelled lines per buying company."""
    return _buyer(spark, root, ["cancel_amount"], ["order_cancel_amt"])


def run_completion_rate(spark, root):
    """Share of a buying company's lines that are finished (4 dp)."""
    return _buyer(spark, root, ["rate"], ["order_finish_rate"])


def run_order_cycle(spark, root):
    """Days between first and last order divided by the line count, per buying company."""
    return _buyer(spark, root, ["cycle"], ["order_avg_date"])


def run_finished_amount(spark, root):
    """Total payment on finished lines per buying company."""
    return _buyer(spark, root, ["finish_amount"], ["order_finish_amt"])


def run_discount_usage(spark, root):
    """Number and total of discounted finished lines per buying company."""
    return _buyer(spark, root, ["discount"], ["discount_count", "discount_amt"])


def run_shipment_shortfall(spark, root):
    """Finished lines shipped short of the ordered quantity, and the value short, per buyer."""
    return _buyer(spark, root, ["send_gap"], ["send_gap_count", "send_gap_amt"])


def run_receipt_shortfall(spark, root):
    """Finished lines received short of the shipped quantity, and the value short, per buyer."""
    return _buyer(spark, root, ["receive_gap"], ["receive_gap_count", "receive_gap_amt"])


def run_category_breadth(spark, root):
    """Distinct product categories a company bought on finished lines."""
    return _buyer(spark, root, ["breadth"], ["prod_type_count"])


def run_weekly_activity(spark, root):
    """Mean finished lines and amount per active (calendar year, ISO week) of each buyer."""
    return _buyer(spark, root, ["weekly"], ["week_num_orders", "week_amt_orders"])


def run_monthly_activity(spark, root):
    """Mean finished lines and amount per active calendar month of each buyer."""
    return _buyer(spark, root, ["monthly"], ["month_num_orders", "month_amt_orders"])


def run_trailing_activity(spark, root):
    """Finished lines and amount in the 30, 60, 90 and 180 days before the as-of date, per buyer."""
    return _buyer(spark, root, ["trailing"], [f"{k}_{n}_orders" for n in ind.TRAILING_DAYS for k in ("num", "amt")])


def run_order_gap_stats(spark, root):
    """Mean, deviation and longest gap in days between a buyer's consecutive finished orders."""
    return _buyer(spark, root, ["gaps"], ["avg_tran_day", "std_tran_day", "max_tran_day"])


def run_buyer_indicators(spark, root):
    """All 31 buyer-side indicators, one row per buying company_id."""
    return ind.buyer_indicators(_t(spark, root, "trade_lines"), AS_OF)


def run_seller_indicators(spark, root):
    """All 31 seller-side indicators, prefixed sale_, keyed by seller_id."""
    return ind.seller_indicators(_t(spark, root, "trade_lines"), AS_OF)


def run_company_indicators(spark, root):
    """62 indicators per company: buyer side left-joined with its seller side."""
    lines = _t(spark, root, "trade_lines")
    return ind.company_indicators(lines, lines, AS_OF)


# ---------------------------------------------------------- annotations ----

def run_flatten_annotations(spark, root):
    """One row per component of each image: positions, image, base name, box and value."""
    return an.flatten_annotations(_t(spark, root, "label_docs"))


def run_match_open_tasks(spark, root):
    """Task of each image by exact base name (largest task_id on duplicates); unmatched = labelled."""
    return an.match_open_tasks(_t(spark, root, "label_docs"), _t(spark, root, "label_tasks"))


def run_boxes_to_polygons(spark, root):
    """Centre-size boxes as four corner points."""
    return an.boxes_to_polygons(an.flatten_annotations(_t(spark, root, "label_docs")))


def run_boxes_to_rects(spark, root):
    """Centre-size boxes as top-left corner, width, height and zero rotation."""
    return an.boxes_to_rects(an.flatten_annotations(_t(spark, root, "label_docs")))


def run_export_label_payloads(spark, root):
    """One upload payload per open task, and a row without task and payload per image that has none."""
    docs, tasks = _t(spark, root, "label_docs"), _t(spark, root, "label_tasks")
    payloads = an.build_label_payloads(an.flatten_annotations(docs), tasks)
    unmatched = an.match_open_tasks(docs, tasks).where("not matched").select("image_name")
    return payloads.unionByName(unmatched, allowMissingColumns=True)



def run_category_status_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per product category: lines, paid amount and mean unit price for each order status.

    Statuses are compared after trimming, so '已完成 ' counts as finished; statuses
    outside the vocabulary (including null) are left out of the cells.
    """
    labels = F.create_map(*[F.lit(x) for kv in STATUS_LABELS.items() for x in kv])
    lines = _t(spark, root, "trade_lines").where(F.col("category").isNotNull())
    status = F.try_element_at(labels, F.trim(F.col("order_status")))
    return pivot_measures(
        lines, ["category"], status, list(STATUS_LABELS.values()),
        {"lines": lambda: F.count(F.lit(1)), "paid": lambda: F.sum("pay_amt").cast("double"),
         "mean_price": lambda: F.avg(F.col("unit_price").cast("double"))},
        fill={"lines": 0})


def run_monthly_order_display(spark: SparkSession, root: str) -> DataFrame:
    """Orders per month as a presentation copy: amount in 万 and share as percentage text."""
    report = mr.orders_by_month(mr.orders(_t(spark, root, "trade_lines")))
    return report.select("month", "merchants", "orders", in_units("amount", WAN).alias("amount_wan"),
                         percent_text("share").alias("share_pct"))


# ------------------------------------------------------- reference SQL ----
# DuckDB statements of what each job returns, over views named after the tables.
# Tests run them beside the Spark jobs and compare the results.

_FIN = "order_status = '已完成'"


def exact_ratio_sql(num: str, den: str, digits: int) -> str:
    """num / den rounded half-to-even on the exact quotient (num with at most 2 decimals)."""
    q = f"((({num}) * 100)::HUGEINT * 1000000000000 // nullif(({den})::HUGEINT, 0))"
    return f"round_even({q}::DECIMAL(38,0) * 0.00000000000001, {digits})::DOUBLE"

_BUYERS = "SELECT DISTINCT company_id FROM trade_lines WHERE company_id IS NOT NULL"
_CLEAN = r"regexp_replace(regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '^[-P]+|[-P]+$', '', 'g')"


def _per_buyer(select: str) -> str:
    return f"SELECT company_id, {select} FROM trade_lines WHERE company_id IS NOT NULL GROUP BY company_id"


TRADE_SPAN_SQL = _per_buyer("min(order_time) AS first_tran_time, max(order_time) AS last_tran_time")
STATUS_COUNTS_SQL = _per_buyer(
    "count(order_status) AS order_count, count(*) FILTER (WHERE order_status = '已取消') AS order_cancel_count, "
    f"count(*) FILTER (WHERE {_FIN}) AS order_finish_count")
CANCELLED_AMOUNT_SQL = _per_buyer(
    "coalesce(sum(pay_amt) FILTER (WHERE order_status = '已取消'), 0)::DOUBLE AS order_cancel_amt")
COMPLETION_RATE_SQL = _per_buyer(
    exact_ratio_sql(f"count(*) FILTER (WHERE {_FIN})", "count(order_status)", 4) + " AS order_finish_rate")
ORDER_CYCLE_SQL = _per_buyer(
    "round_even((epoch_us(max(order_time)) - epoch_us(min(order_time))) / 86400000000.0 "
    "/ nullif(count(order_status), 0), 1) AS order_avg_date")
FINISHED_AMOUNT_SQL = _per_buyer(f"coalesce(sum(pay_amt) FILTER (WHERE {_FIN}), 0)::DOUBLE AS order_finish_amt")
DISCOUNT_USAGE_SQL = _per_buyer(
    f"count(*) FILTER (WHERE {_FIN} AND discount_amt > 0) AS discount_count, "
    f"coalesce(sum(discount_amt) FILTER (WHERE {_FIN} AND discount_amt > 0), 0)::DOUBLE AS discount_amt")
SHIPMENT_SHORTFALL_SQL = _per_buyer(
    f"count(*) FILTER (WHERE {_FIN} AND order_num - send_num > 0) AS send_gap_count, "
    f"coalesce(sum((order_num - send_num) * unit_price) FILTER "
    f"(WHERE {_FIN} AND (order_num - send_num) * unit_price > 0), 0)::DOUBLE AS send_gap_amt")
RECEIPT_SHORTFALL_SQL = _per_buyer(
    f"count(*) FILTER (WHERE {_FIN} AND send_num - receive_num > 0) AS receive_gap_count, "
    f"coalesce(sum((send_num - receive_num) * unit_price) FILTER "
    f"(WHERE {_FIN} AND (send_num - receive_num) * unit_price > 0), 0)::DOUBLE AS receive_gap_amt")
CATEGORY_BREADTH_SQL = _per_buyer(f"count(DISTINCT category) FILTER (WHERE {_FIN}) AS prod_type_count")


def _bucket_means(bucket: str, num: str, amt: str) -> str:
    return f"""
WITH pop AS ({_BUYERS}),
b AS (SELECT company_id, year(order_time) AS y, {bucket}(order_time) AS k,
             count(pay_amt) AS c, coalesce(sum(pay_amt), 0) AS a
      FROM trade_lines WHERE {_FIN} AND order_time IS NOT NULL AND company_id IS NOT NULL GROUP BY ALL)
SELECT company_id, coalesce({exact_ratio_sql("sum(c)", "count(k)", 0)}, 0) AS {num},
       coalesce({exact_ratio_sql("sum(a)", "count(k)", 2)}, 0) AS {amt}
FROM pop LEFT JOIN b USING (company_id) GROUP BY company_id"""


WEEKLY_ACTIVITY_SQL = _bucket_means("weekofyear", "week_num_orders", "week_amt_orders")
MONTHLY_ACTIVITY_SQL = _bucket_means("month", "month_num_orders", "month_amt_orders")
TRAILING_ACTIVITY_SQL = _per_buyer(", ".join(
    f"count(*) FILTER (WHERE {_FIN} AND order_time >= TIMESTAMP '2019-08-01' - INTERVAL {n} DAY) AS num_{n}_orders, "
    f"coalesce(sum(pay_amt) FILTER (WHERE {_FIN} AND order_time >= TIMESTAMP '2019-08-01' - INTERVAL {n} DAY), 0)"
    f"::DOUBLE AS amt_{n}_orders" for n in (30, 60, 90, 180)))
ORDER_GAP_STATS_SQL = f"""
WITH pop AS ({_BUYERS}),
e AS (SELECT DISTINCT company_id, order_id, order_time FROM trade_lines
      WHERE {_FIN} AND company_id IS NOT NULL AND order_time IS NOT NULL),
g AS (SELECT company_id, round_even((epoch_us(order_time) - epoch_us(lag(order_time) OVER
          (PARTITION BY company_id ORDER BY order_time))) / 86400000000.0, 2) AS gap FROM e),
s AS (SELECT company_id, avg(gap) AS a, stddev_samp(gap) AS sd, max(gap) AS m FROM g WHERE gap IS NOT NULL GROUP BY 1)
SELECT company_id, coalesce(a, 0) AS avg_tran_day, coalesce(sd, 0) AS std_tran_day, coalesce(m, 0) AS max_tran_day
FROM pop LEFT JOIN s USING (company_id)"""

MISSING_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate "
    f"FROM trade_lines HAVING avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) > 0"
    for c in ("order_id", "line_no", "company_id", "buyer_name", "seller_id", "product_id", "product_name",
              "category", "unit_price", "order_num", "send_num", "receive_num", "order_time", "send_time",
              "receive_time", "discount_amt", "coupon_amt", "pay_amt", "order_status", "load_time"))
VALUE_COUNTS_SQL = ("SELECT order_status, count(*) AS lines FROM trade_lines WHERE order_status IS NOT NULL "
                    "GROUP BY order_status")
DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, "
    f"min({c}::DOUBLE) AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c}::DOUBLE) AS max FROM trade_lines"
    for c in LINE_MEASURES)
CHECK_PRIMARY_KEY_SQL = ("SELECT order_id, line_no, count(*) AS copies FROM trade_lines GROUP BY order_id, line_no "
                         "HAVING order_id IS NULL OR line_no IS NULL OR count(*) > 1")
DISTINCT_COUNT_SQL = ("SELECT category, count(DISTINCT company_id) + max(CASE WHEN company_id IS NULL THEN 1 ELSE 0 END)"
                      " AS buyers FROM trade_lines WHERE category IS NOT NULL GROUP BY category")
CATEGORY_STATUS_CROSSTAB_SQL = ("SELECT category, order_status, count(*) AS lines FROM trade_lines "
                                "WHERE category IS NOT NULL AND order_status IS NOT NULL "
                                "GROUP BY CUBE (category, order_status)")
DUPLICATE_ROWS_SQL = """
SELECT due_no, id_no, prod_id, repay_date, capital, repay_source, normal_interest, penalty_interest, jnl_no
FROM (SELECT due_no, id_no, prod_id, repay_date, capital, repay_source, normal_interest, penalty_interest, jnl_no,
             count(*) AS n FROM bank_repayments GROUP BY ALL) r
JOIN range(1, 100000) t(i) ON t.i < r.n"""
CLEAN_IDENTIFIERS_SQL = (f"SELECT DISTINCT buyer_name, {_CLEAN.format(c='buyer_name')} AS clean_name "
                         "FROM trade_lines WHERE buyer_name IS NOT NULL")
DROP_TEST_ACCOUNTS_SQL = ("SELECT company_name, order_id, request_amt, request_time, loan_status, loan_amt "
                          "FROM finance_requests WHERE company_name IS NULL OR NOT contains(company_name, '测试')")
ACTIVE_WHITELIST_SQL = """
SELECT company_id, id_no, credit_limit, audit_time FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY credit_limit DESC, audit_time DESC, id_no DESC) AS rn
  FROM credit_grants WHERE status = 0 AND sign_status = 0) WHERE rn = 1"""
_BIRTH = ("CASE WHEN regexp_matches(substr({c}, 7, 8), '^[0-9]{{8}}$') "
          "THEN try_strptime(substr({c}, 7, 8), '%Y%m%d')::DATE END")
_GENDER = ("CASE WHEN substr({c}, 17, 1) IN ('1','3','5','7','9') THEN 'male' "
           "WHEN substr({c}, 17, 1) IN ('0','2','4','6','8') THEN 'female' END")
ID_DEMOGRAPHICS_SQL = f"""
SELECT legal_person_id, b AS birth_date, {_GENDER.format(c='legal_person_id')} AS gender,
       floor(datediff('day', b, DATE '2019-08-01') / 365)::INT AS age
FROM (SELECT DISTINCT legal_person_id, {_BIRTH.format(c='legal_person_id')} AS b FROM merchants
      WHERE legal_person_id IS NOT NULL)"""
SCAN_FILE_DATE_SQL = """
SELECT batch_file, try_strptime(nullif(regexp_extract(batch_file, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), ''),
                                '%Y%m%d')::DATE AS file_date
FROM (SELECT DISTINCT batch_file FROM merchants)"""

_COMPANIES = ("companies AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY batch_no)"
              " AS rn FROM merchants) WHERE rn = 1)")
CREDITED_COMPANIES_SQL = f"""
WITH {_COMPANIES}
SELECT g.company_id, g.id_no, g.credit_limit, g.audit_time, c.city_name, c.certificate_num
FROM credit_grants g LEFT JOIN companies c ON g.company_id = c.company_id"""
BORROWER_COMPANIES_SQL = f"""
WITH {_COMPANIES}, b AS (SELECT DISTINCT id_no FROM bank_loans), l AS (SELECT DISTINCT id_no, company_id FROM credit_grants)
SELECT b.id_no, l.company_id, c.city_name FROM b LEFT JOIN l ON b.id_no = l.id_no
LEFT JOIN companies c ON l.company_id = c.company_id"""
CUSTOMER_MASTER_SQL = """
WITH b AS (SELECT DISTINCT id_no, TRUE AS has_loan FROM bank_loans),
g AS (SELECT DISTINCT company_id, id_no, TRUE AS has_grant FROM credit_grants),
c AS (SELECT DISTINCT company_id, TRUE AS has_company FROM merchants),
bg AS (SELECT coalesce(b.id_no, g.id_no) AS id_no, g.company_id, b.has_loan, g.has_grant
       FROM b FULL JOIN g ON b.id_no = g.id_no)
SELECT bg.id_no, coalesce(bg.company_id, c.company_id) AS company_id, coalesce(has_loan, FALSE) AS has_loan,
       coalesce(has_grant, FALSE) AS has_grant, coalesce(has_company, FALSE) AS has_company
FROM bg FULL JOIN c ON bg.company_id = c.company_id"""
AUDIT_ZERO_LIMIT_SQL = """
SELECT z.id_no, z.company_id, n.loans FROM (SELECT DISTINCT id_no, company_id FROM credit_grants WHERE credit_limit = 0) z
JOIN (SELECT id_no, count(*) AS loans FROM bank_loans GROUP BY id_no) n ON z.id_no = n.id_no"""
AUDIT_UNLISTED_LOANS_SQL = """
SELECT due_no, id_no, loan_amount, loan_date FROM bank_loans l
WHERE NOT EXISTS (SELECT 1 FROM credit_grants g WHERE g.id_no = l.id_no AND g.credit_limit IS NOT NULL)"""
AUDIT_MISSING_COMPANY_SQL = """
SELECT DISTINCT g.id_no, g.company_id FROM credit_grants g
WHERE g.id_no IN (SELECT id_no FROM bank_loans) AND g.company_id NOT IN (SELECT company_id FROM merchants)"""

_COUNTED = "counted AS (SELECT DISTINCT * FROM bank_repayments WHERE repay_source IN (1, 3))"
REPAYMENTS_BY_GENDER_SQL = f"""
WITH {_COUNTED}, g AS (SELECT {_GENDER.format(c='id_no')} AS gender, repay_source FROM counted),
k AS (SELECT gender, repay_source, count(*) AS payments FROM g WHERE gender IS NOT NULL GROUP BY ALL)
SELECT gender, repay_source, payments, sum(payments) OVER (PARTITION BY gender) / sum(payments) OVER () AS share FROM k"""
_AGED = (f"{_COUNTED}, aged AS (SELECT *, floor(datediff('day', {_BIRTH.format(c='id_no')}, DATE '2019-08-01') / 365)"
         "::INT AS age FROM counted)")
AGE_PARETO_SQL = f"""
WITH {_AGED}, p AS (SELECT age, sum(capital)::DOUBLE AS principal FROM aged WHERE age IS NOT NULL GROUP BY age),
c AS (SELECT age, principal, sum(principal) OVER (ORDER BY age) AS cumulative,
             sum(principal) OVER (ORDER BY age) / sum(principal) OVER () AS cumulative_share FROM p)
SELECT age, principal, cumulative, cumulative_share,
       (SELECT min(age) FROM c WHERE cumulative_share > 0.8) AS threshold_age FROM c"""
AGE_BAND_RISK_SQL = f"""
WITH {_AGED},
e AS (SELECT unnest([17, 24, 30, 36, 42, 48, 54, 60, 66, 72]) AS lo, unnest([24, 30, 36, 42, 48, 54, 60, 66, 72, 80]) AS hi),
j AS (SELECT e.lo, e.hi, sum(a.capital)::DOUBLE AS principal, count(a.repay_source) FILTER (WHERE a.repay_source = 1) AS normal,
             count(a.repay_source) FILTER (WHERE a.repay_source = 3) AS compensated
      FROM e LEFT JOIN aged a ON a.age >= e.lo AND a.age < e.hi GROUP BY e.lo, e.hi),
f AS (SELECT lo, hi, coalesce(principal, 0) AS principal, normal, compensated FROM j)
SELECT lo AS bin_lo, hi AS bin_hi, principal, normal, compensated, principal / sum(principal) OVER () AS share,
       sum(principal) OVER (ORDER BY lo) / sum(principal) OVER () AS cumulative_share,
       compensated / nullif(normal + compensated, 0) AS compensation_rate FROM f"""

_REQUESTS = (f"req AS (SELECT * REPLACE ({_CLEAN.format(c='company_name')} AS company_name) FROM finance_requests "
             "WHERE company_name IS NOT NULL AND NOT contains(company_name, '测试'))")
LOAN_APPLICATION_FUNNEL_SQL = f"""
WITH {_REQUESTS}
SELECT company_name, min(request_time) AS first_request, max(request_time) AS last_request, count(*) AS requests,
  count(*) FILTER (WHERE loan_status = '已取消') AS cancelled, count(*) FILTER (WHERE loan_status = '已终止') AS terminated,
  count(*) FILTER (WHERE loan_status = '已结清') AS settled, count(*) FILTER (WHERE loan_status = '贷款期') AS running,
  {exact_ratio_sql("count(*) FILTER (WHERE loan_status = '已结清')",
                   "count(*) FILTER (WHERE loan_status IN ('已结清', '已终止', '已取消'))", 4)} AS completion_rate
FROM req GROUP BY company_name"""
LOAN_OVERDUE_PROFILE_SQL = f"""
WITH {_REQUESTS}
SELECT company_name, sum(loan_amt)::DOUBLE AS principal, avg(overdue_rate) AS mean_rate,
  sum(overdue_interest)::DOUBLE AS penalty, count(*) FILTER (WHERE overdue_interest > 0) AS with_penalty,
  (count(*) FILTER (WHERE overdue_interest > 0))::DOUBLE / nullif(count(*) FILTER (WHERE loan_status = '已结清'), 0)
    AS penalty_share
FROM req WHERE loan_status IN ('已结清', '逾期') GROUP BY company_name"""
LOAN_ACTIVITY_SQL = f"""
WITH {_REQUESTS}, r AS (SELECT * FROM req WHERE loan_status IN ('已结清', '逾期') AND loan_time IS NOT NULL),
w AS (SELECT company_name, count(*) AS n, coalesce(sum(loan_amt), 0) AS a FROM r
      GROUP BY company_name, year(loan_time), weekofyear(loan_time)),
m AS (SELECT company_name, count(*) AS n, coalesce(sum(loan_amt), 0) AS a FROM r
      GROUP BY company_name, year(loan_time), month(loan_time)),
ws AS (SELECT company_name, {exact_ratio_sql("sum(n)", "count(*)", 0)} AS week_loans,
              {exact_ratio_sql("sum(a)", "count(*)", 2)} AS week_amount FROM w GROUP BY 1),
ms AS (SELECT company_name, {exact_ratio_sql("sum(n)", "count(*)", 0)} AS month_loans,
              {exact_ratio_sql("sum(a)", "count(*)", 2)} AS month_amount FROM m GROUP BY 1)
SELECT * FROM ws JOIN ms USING (company_name)"""
DAILY_VS_INDUSTRY_SQL = f"""
WITH f AS (SELECT * FROM trade_lines WHERE {_FIN} AND company_id IS NOT NULL AND order_time IS NOT NULL),
focus AS (SELECT company_id FROM f GROUP BY company_id ORDER BY count(*) DESC, company_id LIMIT 1),
d AS (SELECT company_id, order_time::DATE AS day, coalesce(sum(pay_amt), 0)::DOUBLE AS amt, count(*) AS n FROM f GROUP BY ALL)
SELECT day, avg(amt) AS industry_amount, avg(n) AS industry_lines,
  coalesce(sum(amt) FILTER (WHERE company_id = (SELECT company_id FROM focus)), 0) AS company_amount,
  coalesce(sum(n) FILTER (WHERE company_id = (SELECT company_id FROM focus)), 0) AS company_lines
FROM d GROUP BY day"""

_FLAT = """
flat AS (
  SELECT doc_id, image_pos, img.image AS image, component_pos - 1 AS component_pos,
         img.component[component_pos].component_detail AS d
  FROM (SELECT doc_id, i - 1 AS image_pos, label[i] AS img FROM label_docs, range(1, len(label) + 1) t(i))
  JOIN LATERAL range(1, len(img.component) + 1) u(component_pos) ON TRUE)"""
FLATTEN_ANNOTATIONS_SQL = f"""
WITH {_FLAT}
SELECT doc_id, image_pos::INT AS image_pos, component_pos::INT AS component_pos, image,
       regexp_extract(image, '[^/]*$') AS image_name, d.x AS x, d.y AS y, d.width AS width, d.height AS height,
       d.content_value AS content_value FROM flat"""
MATCH_OPEN_TASKS_SQL = """
WITH n AS (SELECT DISTINCT regexp_extract(img.image, '[^/]*$') AS image_name
           FROM (SELECT unnest(label) AS img FROM label_docs)),
t AS (SELECT name, max(task_id) AS task_id FROM label_tasks GROUP BY name)
SELECT image_name, t.task_id, t.task_id IS NOT NULL AS matched FROM n LEFT JOIN t ON n.image_name = t.name"""
BOXES_TO_RECTS_SQL = f"""
WITH {_FLAT}
SELECT doc_id, image_pos::INT AS image_pos, component_pos::INT AS component_pos, d.x - d.width / 2 AS "left",
       d.y - d.height / 2 AS top, d.width AS width, d.height AS height, 0.0::DOUBLE AS rotation FROM flat"""
BOXES_TO_POLYGONS_SQL = f"""
WITH {_FLAT}, h AS (SELECT *, trunc(d.width / 2) AS hw, trunc(d.height / 2) AS hh FROM flat)
SELECT doc_id, image_pos::INT AS image_pos, component_pos::INT AS component_pos,
  CASE WHEN d.x IS NOT NULL AND d.y IS NOT NULL AND d.width IS NOT NULL AND d.height IS NOT NULL THEN
  [[d.x - hw, d.y - hh], [d.x + hw, d.y - hh], [d.x + hw, d.y + hh], [d.x - hw, d.y + hh]] END AS points FROM h"""

CATEGORY_STATUS_PIVOT_SQL = "SELECT category, " + ", ".join(
    f"count(*) FILTER (WHERE trim(order_status) = '{text}') AS {label}_lines, "
    f"(sum(pay_amt) FILTER (WHERE trim(order_status) = '{text}'))::DOUBLE AS {label}_paid, "
    f"avg(unit_price::DOUBLE) FILTER (WHERE trim(order_status) = '{text}') AS {label}_mean_price"
    for text, label in STATUS_LABELS.items()) + " FROM trade_lines WHERE category IS NOT NULL GROUP BY category"


RECONCILE_FINANCED_ORDERS_SQL = """
WITH q AS (SELECT order_id, count(*) AS requests, coalesce(sum(request_amt), 0) AS requested,
                  coalesce(sum(loan_amt), 0) AS lent FROM finance_requests GROUP BY order_id),
o AS (SELECT order_id, coalesce(sum(pay_amt), 0) AS worth, bool_and(coalesce(order_status = '已取消', FALSE)) AS cancelled
      FROM (SELECT DISTINCT * FROM trade_lines) GROUP BY order_id)
SELECT q.order_id, requests, requested::DOUBLE AS requested, lent::DOUBLE AS lent, o.order_id IS NOT NULL AS found,
       worth::DOUBLE AS order_amount, cancelled, greatest(lent - coalesce(worth, 0), 0)::DOUBLE AS excess
FROM q LEFT JOIN o ON o.order_id = q.order_id"""
