"""Merchant, order, credit-programme and exposure jobs, and the monthly portfolio report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import cleaning as cl
from creditlens.operators import linking as lk
from creditlens.operators import loans as ln
from creditlens.operators import merchants as mr
from creditlens.plans import quality
from creditlens.plans.quality import exact_ratio_sql as _ratio
from creditlens.operators.indicators import FINISHED, trade_indicators
from creditlens.operators.reshape import long_form
from creditlens.operators.spans import distinct_by_span
from creditlens.session import materialize
from creditlens.sources.tables import read_table

AS_OF = dt.date(2019, 8, 1)
REPORT_MONTH = "2019-07"


def _lines(spark, root):
    return read_table(spark, root, "trade_lines")


def _orders(spark, root):
    return mr.orders(_lines(spark, root))


def _whitelist(spark, root):
    return cl.active_whitelist(read_table(spark, root, "credit_grants"))


def _companies(spark, root):
    return cl.company_records(read_table(spark, root, "merchants"))


def _run_rate(spark, root):
    return mr.merchant_run_rate(_orders(spark, root), AS_OF)


def run_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: merchants, orders, total, mean per order and per merchant (2 dp), largest."""
    return mr.order_summary(_orders(spark, root))


def run_merchant_month_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Merchant x month: ordered, discount, paid amounts and orders, with all margins (cube)."""
    return mr.merchant_month_matrix(_lines(spark, root))


def run_merchant_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Top k merchants by order amount (or mean order), with orders, mean and share."""
    return mr.merchant_ranking(_orders(spark, root), 20)


def run_orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per order month and in total: merchants, orders, amount, means (2 dp) and share."""
    return mr.orders_by_month(_orders(spark, root))


def run_orders_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant city and in total (city null): merchants, orders, amount, means and share."""
    return mr.orders_by_region(_orders(spark, root), _companies(spark, root))


def run_merchant_run_rate(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's monthly order count and amount over the last year, scaled by its tenure in it."""
    return _run_rate(spark, root)


def run_run_rate_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Merchants per right-closed band of monthly order amount, with share and cumulative share."""
    return mr.run_rate_distribution(_run_rate(spark, root))


def run_order_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Merchants and orders per right-closed band of order amount, order share and cumulative."""
    return mr.order_size_distribution(_orders(spark, root))


def run_product_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Per product: value, distinct orders and merchants, with shares (4 dp)."""
    return mr.product_ranking(_lines(spark, root))


def run_lead_time_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and share per whole day for each leg (floored: minus one hour is -1)."""
    return mr.lead_time_distribution(_lines(spark, root))


def run_delivery_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Orders received before they were dispatched (floored send -> receive days below 0)."""
    return mr.delivery_anomalies(_lines(spark, root))


def run_turnover_to_limit(spark: SparkSession, root: str) -> DataFrame:
    """Monthly and annual turnover over credit limit per credited merchant, with ratio band."""
    return mr.turnover_to_limit(_run_rate(spark, root), _whitelist(spark, root))


def run_turnover_to_borrowing(spark: SparkSession, root: str) -> DataFrame:
    """Annual order turnover over annual borrowing per borrower, band and a flag above 10."""
    borrowing = ln.annualized_borrowing(read_table(spark, root, "bank_loans"), AS_OF, 730)
    return mr.turnover_to_borrowing(borrowing, _whitelist(spark, root), _run_rate(spark, root))


def run_borrowing_to_limit(spark: SparkSession, root: str) -> DataFrame:
    """Annual borrowing over credit limit per borrower (zero limit: unknown), with ratio band."""
    borrowing = ln.annualized_borrowing(read_table(spark, root, "bank_loans"), AS_OF, 730)
    return mr.borrowing_to_limit(borrowing, _whitelist(spark, root))


def run_order_gap_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Companies per right-closed band of each order-gap statistic (values <= 0 dropped)."""
    gaps = trade_indicators(_lines(spark, root), "company_id", AS_OF, ["gaps"])
    return mr.order_gap_distribution(gaps)


def run_order_vs_loan_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Order-gap statistics of each company beside the loan-gap statistics of its owner."""
    gaps = trade_indicators(_lines(spark, root), "company_id", AS_OF, ["gaps"])
    loan_gaps = ln.loan_gap_stats(read_table(spark, root, "bank_loans"))
    return mr.order_vs_loan_cadence(gaps, loan_gaps, _companies(spark, root), read_table(spark, root, "credit_grants"))


def run_merchants_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers, sellers and orders in every span of consecutive months."""
    return distinct_by_span(_lines(spark, root), "order_time", {"buyers": "company_id", "sellers": "seller_id", "orders": "order_id"})


def run_credit_programme_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: grants, total and mean limit, borrowers, take-up, balance and regions."""
    return mr.credit_programme_summary(_whitelist(spark, root), _companies(spark, root),
                                       read_table(spark, root, "bank_loans"),
                                       read_table(spark, root, "bank_repayments"))


def run_merchants_by_limit(spark: SparkSession, root: str) -> DataFrame:
    """Whitelisted companies per exact credit limit with share, and a total row (limit null)."""
    return mr.merchants_by_limit(_whitelist(spark, root))


def run_credit_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per city and in total (city null): total limit, companies, mean limit (2 dp) and shares."""
    return mr.credit_by_region(_whitelist(spark, root), _companies(spark, root))


def run_credit_by_company_age(spark: SparkSession, root: str) -> DataFrame:
    """Limit and companies per left-closed band of company age (whole days / 365)."""
    # Saved first: every test for a band would parse the registration time again.
    ages = materialize(_companies(spark, root).select("company_id", "register_time"), "registrations")
    return mr.credit_by_company_age(_whitelist(spark, root), ages, AS_OF)


def run_credit_by_owner_age(spark: SparkSession, root: str) -> DataFrame:
    """Limit and distinct certificates per left-closed band of owner age."""
    return mr.credit_by_owner_age(_whitelist(spark, root), _companies(spark, root), AS_OF)


def monthly_portfolio_report(lines: DataFrame, merchants: DataFrame, grants: DataFrame, loans: DataFrame,
                             repayments: DataFrame, month: str, as_of) -> dict[str, DataFrame]:
    """The monthly bundle: merchant, order, loan-book and exposure reports.

    Reports that exist for all history and for the reporting month take the month
    as an input filter (orders placed in the month, borrowers new that month).
    """
    # Inputs shared by many reports are computed once and saved to the checkpoint folder.
    companies = materialize(cl.company_records(merchants), "companies")
    whitelist = materialize(cl.active_whitelist(grants), "whitelist")
    order_rows = materialize(mr.orders(lines), "orders")
    month_orders = order_rows.where(F.date_format("order_time", "yyyy-MM") == month)
    detail = materialize(ln.loan_repayment_detail(loans, repayments, as_of), "loan-detail")
    run_rate = mr.merchant_run_rate(order_rows, as_of)
    borrowing = ln.annualized_borrowing(loans, as_of, 730)
    return {
        "credit_programme": mr.credit_programme_summary(whitelist, companies, loans, repayments),
        "merchants_by_limit": mr.merchants_by_limit(whitelist),
        "credit_by_region": mr.credit_by_region(whitelist, companies),
        "credit_by_company_age": mr.credit_by_company_age(whitelist, companies, as_of),
        "credit_by_owner_age": mr.credit_by_owner_age(whitelist, companies, as_of),
        "order_summary": mr.order_summary(order_rows),
        "order_summary_month": mr.order_summary(month_orders),
        "merchant_ranking": mr.merchant_ranking(order_rows),
        "merchant_ranking_month": mr.merchant_ranking(month_orders),
        "orders_by_month": mr.orders_by_month(order_rows),
        "orders_by_region": mr.orders_by_region(order_rows, companies),
        "run_rate_distribution": mr.run_rate_distribution(run_rate),
        "order_size_distribution": mr.order_size_distribution(order_rows),
        "lead_time_distribution": mr.lead_time_distribution(lines),
        "new_borrowers": ln.new_borrowers(loans, month),
        "loan_book_summary": ln.loan_book_summary(loans, repayments),
        "monthly_balance": ln.monthly_balance(loans, repayments),
        "overdue_by_month": ln.overdue_by_month(ln.overdue_detail(detail)),
        "compensation_by_month": ln.compensation_by_month(ln.compensation_detail(detail)),
        "repayment_cohorts": ln.repayment_cohorts(detail, loans),
        "turnover_to_limit": mr.turnover_to_limit(run_rate, whitelist),
        "turnover_to_borrowing": mr.turnover_to_borrowing(borrowing, whitelist, run_rate),
        "borrowing_to_limit": mr.borrowing_to_limit(borrowing, whitelist),
    }


def run_monthly_portfolio_report(spark: SparkSession, root: str) -> DataFrame:
    """All reports of the July 2019 portfolio bundle as one long table (report, key, measure, value)."""
    reports = monthly_portfolio_report(
        _lines(spark, root), read_table(spark, root, "merchants"), read_table(spark, root, "credit_grants"),
        read_table(spark, root, "bank_loans"), read_table(spark, root, "bank_repayments"), REPORT_MONTH, AS_OF)
    return long_form(reports, keys=("company_id", "credit_limit", "bin_lo", "bin_hi", "days"))


def run_borrower_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders of borrowing companies: earliest time, amount over distinct lines, line count."""
    return lk.borrower_orders(_lines(spark, root), read_table(spark, root, "credit_grants"),
                              read_table(spark, root, "bank_loans"))


def run_daily_finished(spark: SparkSession, root: str) -> DataFrame:
    """Finished lines and amount per order date over the whole ledger (batch form)."""
    lines = _lines(spark, root).distinct()
    fin = lines.where((F.col("order_status") == FINISHED) & F.col("order_time").isNotNull())
    return fin.groupBy(F.to_date("order_time").alias("day")).agg(
        F.count("*").alias("lines"), F.sum("pay_amt").cast("double").alias("amount"))


# ------------------------------------------------------- reference SQL ----
# DuckDB statements of what each job returns, over views named after the tables.

_ORDERS = """orders AS (
  SELECT order_id, max(company_id) AS company_id, min(order_time) AS order_time, sum(pay_amt) AS amount
  FROM (SELECT DISTINCT * FROM trade_lines) GROUP BY order_id HAVING max(company_id) IS NOT NULL)"""
_WHITELIST = """whitelist AS (
  SELECT company_id, id_no, credit_limit, audit_time FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY credit_limit DESC, audit_time DESC, id_no DESC) AS rn
    FROM credit_grants WHERE status = 0 AND sign_status = 0) WHERE rn = 1)"""
_FORMATS = ("['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y%m%d%H%M%S', '%Y%m%d', '%Y/%m/%d', '%Y/%m/%d %H:%M', "
            "'%Y/%m/%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%dT%H:%M:%S.000+08:00', '%m/%d/%Y %H:%M:%S']")
_COMPANIES = f"""companies AS (
  SELECT * REPLACE (try_strptime(nullif(trim(register_time), ''), {_FORMATS}) AS register_time) FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY batch_no) AS rn FROM merchants) WHERE rn = 1)"""
_RUN_RATE = """run_rate AS (
  SELECT company_id, (floor((epoch_us(TIMESTAMP '2019-08-01') - epoch_us(min(order_time))) / 86400000000.0) + 1)::INT
           AS tenure, count(*) AS orders, sum(amount)::DOUBLE AS amount
  FROM orders WHERE order_time >= TIMESTAMP '2019-08-01' - INTERVAL 365 DAY GROUP BY company_id)"""
_BORROWING = """borrowing AS (
  SELECT id_no, count(*) / 730.0 * 365 AS annual_loans, sum(loan_amount)::DOUBLE / 730 * 365 AS annual_amount
  FROM bank_loans WHERE loan_date >= DATE '2019-08-01' - INTERVAL 730 DAY GROUP BY id_no)"""
_RATIO_EDGES = ("list_concat([0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.1], [1.2, 1.4, 1.6, 1.8], "
                "[2.0, 2.5, 3.0, 3.5, 4.0, 4.5], [5.0, 6.0, 7.0, 8.0, 9.0, 10.0])")


def _bin_lo_sql(v: str, edges: str) -> str:
    """Low edge of the right-closed bin (lo, hi] holding v; the top bin is open."""
    return (f"(SELECT max(e) FROM (SELECT unnest({edges})::DOUBLE AS e) WHERE e < {v} "
            f"AND {v} IS NOT NULL AND {v} > 0)")


def _dist_sql(src: str, value: str, edges: str, measures: str, closed: str = "right") -> str:
    cond = (f"v > b.lo AND (v <= b.hi OR b.hi IS NULL)" if closed == "right"
            else f"v >= b.lo AND (v < b.hi OR b.hi IS NULL)")
    return f"""
b AS (SELECT e AS lo, lead(e) OVER (ORDER BY e) AS hi FROM (SELECT unnest({edges})::DOUBLE AS e)),
src AS (SELECT *, {value} AS v FROM {src}),
d AS (SELECT b.lo AS bin_lo, b.hi AS bin_hi, {measures} FROM b LEFT JOIN src ON {cond} GROUP BY b.lo, b.hi)"""


ORDER_SUMMARY_SQL = f"""
WITH {_ORDERS}
SELECT count(DISTINCT company_id) AS merchants, count(*) AS orders, sum(amount)::DOUBLE AS total,
       {_ratio("sum(amount)", "count(*)", 2)} AS per_order, {_ratio("sum(amount)", "count(DISTINCT company_id)", 2)}
       AS per_merchant, max(amount)::DOUBLE AS largest FROM orders"""
MERCHANT_MONTH_MATRIX_SQL = """
SELECT company_id, strftime(order_time, '%Y-%m') AS month, sum(unit_price * order_num)::DOUBLE AS ordered,
       sum(discount_amt)::DOUBLE AS discount, sum(pay_amt)::DOUBLE AS paid, count(DISTINCT order_id) AS orders
FROM (SELECT DISTINCT * FROM trade_lines) WHERE company_id IS NOT NULL AND order_time IS NOT NULL
GROUP BY CUBE (company_id, strftime(order_time, '%Y-%m'))"""
MERCHANT_RANKING_SQL = f"""
WITH {_ORDERS}, m AS (SELECT company_id, sum(amount) AS amount, count(*) AS orders FROM orders GROUP BY 1)
SELECT row_number() OVER (ORDER BY amount DESC, company_id)::INT AS rank, company_id, amount::DOUBLE AS amount, orders,
       {_ratio("amount", "orders", 2)} AS mean_order, amount::DOUBLE / (SELECT sum(amount) FROM orders) AS share
FROM m ORDER BY amount DESC, company_id LIMIT 20"""
ORDERS_BY_MONTH_SQL = f"""
WITH {_ORDERS}, o AS (SELECT *, strftime(order_time, '%Y-%m') AS month FROM orders WHERE order_time IS NOT NULL),
g AS (SELECT month, count(DISTINCT company_id) AS merchants, count(DISTINCT order_id) AS orders, sum(amount) AS amount
      FROM o GROUP BY month
      UNION ALL SELECT '合计', count(DISTINCT company_id), count(DISTINCT order_id), sum(amount) FROM o)
SELECT month, merchants, orders, amount::DOUBLE AS amount, {_ratio("amount", "merchants", 2)} AS per_merchant,
       {_ratio("amount", "orders", 2)} AS per_order, amount::DOUBLE / (SELECT sum(amount) FROM o) AS share FROM g"""
ORDERS_BY_REGION_SQL = f"""
WITH {_ORDERS}, {_COMPANIES},
o AS (SELECT o.*, c.city_name FROM orders o JOIN companies c ON o.company_id = c.company_id WHERE c.city_name IS NOT NULL),
g AS (SELECT city_name, count(DISTINCT company_id) AS merchants, count(DISTINCT order_id) AS orders, sum(amount) AS amount
      FROM o GROUP BY ROLLUP (city_name))
SELECT city_name, merchants, orders, amount::DOUBLE AS amount, {_ratio("amount", "merchants", 2)} AS per_merchant,
       {_ratio("amount", "orders", 2)} AS per_order, amount::DOUBLE / (SELECT sum(amount) FROM o) AS share FROM g"""
MERCHANT_RUN_RATE_SQL = f"""
WITH {_ORDERS}, {_RUN_RATE}
SELECT company_id, tenure, orders, amount, orders / tenure * 30 AS monthly_orders, amount / tenure * 30 AS monthly_amount
FROM run_rate"""
MERCHANTS_BY_PERIOD_SQL = """
WITH months AS (SELECT strftime(m, '%Y-%m') AS month FROM (SELECT unnest(generate_series(
       date_trunc('month', min(order_time)), date_trunc('month', max(order_time)), INTERVAL 1 MONTH)) AS m FROM trade_lines)),
lines AS (SELECT DISTINCT strftime(order_time, '%Y-%m') AS month, company_id, seller_id, order_id FROM trade_lines
          WHERE order_time IS NOT NULL)
SELECT a.month AS first_month, b.month AS last_month, count(DISTINCT company_id) AS buyers,
       count(DISTINCT seller_id) AS sellers, count(DISTINCT order_id) AS orders
FROM months a JOIN months b ON a.month <= b.month LEFT JOIN lines l ON l.month BETWEEN a.month AND b.month GROUP BY ALL"""
_MONTHLY_EDGES = "list_concat(range(0, 10000, 1000), range(10000, 20000, 2000), range(20000, 105000, 5000), [150000])"
RUN_RATE_DISTRIBUTION_SQL = f"""
WITH {_ORDERS}, {_RUN_RATE}, rr AS (SELECT amount / tenure * 30 AS monthly_amount FROM run_rate),
{_dist_sql("rr", "monthly_amount", _MONTHLY_EDGES, "count(src.v) AS merchants")}
SELECT bin_lo, bin_hi, merchants, merchants / sum(merchants) OVER () AS share,
       sum(merchants) OVER (ORDER BY bin_lo) / sum(merchants) OVER () AS cumulative_share FROM d"""
_ORDER_EDGES = ("list_concat(range(0, 2000, 100), range(2000, 10000, 1000), range(10000, 50000, 10000), "
                "range(50000, 250000, 50000))")
ORDER_SIZE_DISTRIBUTION_SQL = f"""
WITH {_ORDERS}, {_dist_sql("orders", "amount::DOUBLE", _ORDER_EDGES,
                           "count(DISTINCT src.company_id) AS merchants, count(src.v) AS orders")}
SELECT bin_lo, bin_hi, merchants, orders, orders / sum(orders) OVER () AS share,
       sum(orders) OVER (ORDER BY bin_lo) / sum(orders) OVER () AS cumulative_share FROM d"""
PRODUCT_RANKING_SQL = """
WITH p AS (SELECT product_id, sum(order_num * unit_price)::DOUBLE AS value, count(DISTINCT order_id) AS orders,
                  count(DISTINCT company_id) AS merchants FROM (SELECT DISTINCT * FROM trade_lines) GROUP BY product_id)
SELECT product_id, value, orders, merchants, round_even(value / sum(value) OVER (), 4) AS value_share,
       round_even(orders / sum(orders) OVER (), 4) AS order_share,
       round_even(merchants / sum(merchants) OVER (), 4) AS merchant_share FROM p"""
_LEGS = """legs AS (
  SELECT order_id, max(company_id) AS company_id, min(order_time) AS placed, min(send_time) AS sent,
         min(receive_time) AS received FROM trade_lines GROUP BY order_id)"""


def _floor_days(a: str, b: str) -> str:
    return f"floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0)::INT"


LEAD_TIME_DISTRIBUTION_SQL = f"""
WITH {_LEGS},
l AS (SELECT 'order_receive' AS leg, {_floor_days('placed', 'received')} AS days FROM legs UNION ALL
      SELECT 'order_send', {_floor_days('placed', 'sent')} FROM legs UNION ALL
      SELECT 'send_receive', {_floor_days('sent', 'received')} FROM legs),
c AS (SELECT leg, days, count(*) AS orders FROM l WHERE days IS NOT NULL GROUP BY 1, 2)
SELECT leg, days, orders, orders / sum(orders) OVER (PARTITION BY leg) AS share FROM c"""
DELIVERY_ANOMALIES_SQL = f"""
WITH {_LEGS}
SELECT order_id, company_id, sent, received, {_floor_days('sent', 'received')} AS days FROM legs
WHERE {_floor_days('sent', 'received')} < 0"""
TURNOVER_TO_LIMIT_SQL = f"""
WITH {_ORDERS}, {_RUN_RATE}, {_WHITELIST},
j AS (SELECT r.company_id, (r.amount / r.tenure * 30) / w.credit_limit AS monthly_ratio
      FROM run_rate r JOIN whitelist w ON r.company_id = w.company_id WHERE w.credit_limit > 0)
SELECT company_id, monthly_ratio, monthly_ratio * 12 AS annual_ratio,
       {_bin_lo_sql('monthly_ratio * 12', _RATIO_EDGES)} AS bin_lo FROM j"""
TURNOVER_TO_BORROWING_SQL = f"""
WITH {_ORDERS}, {_RUN_RATE}, {_WHITELIST}, {_BORROWING},
j AS (SELECT b.id_no, w.company_id, coalesce(r.amount / r.tenure * 30, 0) * 12 / nullif(b.annual_amount, 0) AS ratio
      FROM borrowing b JOIN whitelist w ON b.id_no = w.id_no LEFT JOIN run_rate r ON w.company_id = r.company_id)
SELECT id_no, company_id, ratio, {_bin_lo_sql('ratio', _RATIO_EDGES)} AS bin_lo, ratio > 10 AS above_ten FROM j"""
BORROWING_TO_LIMIT_SQL = f"""
WITH {_WHITELIST}, {_BORROWING},
j AS (SELECT b.id_no, w.company_id, b.annual_amount / nullif(w.credit_limit, 0)::DOUBLE AS ratio
      FROM borrowing b JOIN whitelist w ON b.id_no = w.id_no)
SELECT id_no, company_id, ratio, {_bin_lo_sql('ratio', _RATIO_EDGES)} AS bin_lo FROM j"""
_GAP_EDGES = "list_concat(range(0, 50, 5), range(50, 110, 10))"
ORDER_GAP_DISTRIBUTION_SQL = f"""
WITH s AS ({quality.ORDER_GAP_STATS_SQL}),
l AS (SELECT 'avg_tran_day' AS statistic, avg_tran_day AS v FROM s UNION ALL
      SELECT 'std_tran_day', std_tran_day FROM s UNION ALL SELECT 'max_tran_day', max_tran_day FROM s),
b AS (SELECT e AS lo, lead(e) OVER (ORDER BY e) AS hi FROM (SELECT unnest({_GAP_EDGES})::DOUBLE AS e)),
g AS (SELECT unnest(['avg_tran_day', 'std_tran_day', 'max_tran_day']) AS statistic)
SELECT g.statistic, b.lo AS bin_lo, b.hi AS bin_hi, count(l.v) AS companies
FROM g CROSS JOIN b LEFT JOIN l ON l.statistic = g.statistic AND l.v > b.lo AND (l.v <= b.hi OR b.hi IS NULL)
GROUP BY 1, 2, 3"""
CREDIT_PROGRAMME_SUMMARY_SQL = f"""
WITH {_WHITELIST}, {_COMPANIES},
w AS (SELECT w.*, c.city_name, w.id_no IN (SELECT id_no FROM bank_loans) AS borrows
      FROM whitelist w LEFT JOIN companies c ON w.company_id = c.company_id),
bal AS (SELECT (SELECT sum(loan_amount) FROM bank_loans) - (SELECT coalesce(sum(capital), 0) FROM
        (SELECT DISTINCT * FROM bank_repayments) WHERE due_no IN (SELECT due_no FROM bank_loans)) AS balance)
SELECT count(*) AS grants, sum(credit_limit)::DOUBLE AS total_limit, {_ratio("sum(credit_limit)", "count(*)", 2)}
       AS mean_limit, count(*) FILTER (WHERE borrows) AS borrowers,
       (count(*) FILTER (WHERE borrows))::DOUBLE / count(*) AS take_up, (SELECT balance FROM bal)::DOUBLE AS balance,
       count(DISTINCT city_name) AS regions FROM w"""
MERCHANTS_BY_LIMIT_SQL = f"""
WITH {_WHITELIST}
SELECT credit_limit, count(*) AS merchants, count(*) / (SELECT count(*) FROM whitelist) AS share
FROM whitelist GROUP BY ROLLUP (credit_limit)"""
CREDIT_BY_REGION_SQL = f"""
WITH {_WHITELIST}, {_COMPANIES},
j AS (SELECT w.*, c.city_name FROM whitelist w JOIN companies c ON w.company_id = c.company_id WHERE c.city_name IS NOT NULL),
g AS (SELECT city_name, sum(credit_limit) AS total_limit, count(*) AS merchants FROM j GROUP BY ROLLUP (city_name))
SELECT city_name, total_limit::DOUBLE AS total_limit, merchants, {_ratio("total_limit", "merchants", 2)} AS mean_limit,
       total_limit / (SELECT sum(credit_limit) FROM j) AS limit_share, merchants / (SELECT count(*) FROM j) AS merchant_share
FROM g"""
_AGE_EDGES = "list_concat([0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5], range(5, 11, 1), [15, 20])"
CREDIT_BY_COMPANY_AGE_SQL = f"""
WITH {_WHITELIST}, {_COMPANIES},
j AS (SELECT w.*, floor((epoch_us(TIMESTAMP '2019-08-01') - epoch_us(c.register_time)) / 86400000000.0) / 365 AS years
      FROM whitelist w JOIN companies c ON w.company_id = c.company_id),
{_dist_sql("(SELECT * FROM j WHERE years >= 0)", "years", _AGE_EDGES,
           "coalesce(sum(src.credit_limit), 0) AS total_limit, count(DISTINCT src.company_id) AS merchants", "left")}
SELECT bin_lo, bin_hi, total_limit::DOUBLE AS total_limit, merchants,
       {_ratio("total_limit", "merchants", 2)} AS mean_limit, merchants / sum(merchants) OVER () AS share FROM d"""
_OWNER_EDGES = "list_concat([18], range(20, 80, 5))"
CREDIT_BY_OWNER_AGE_SQL = f"""
WITH {_WHITELIST}, {_COMPANIES},
j AS (SELECT w.*, c.certificate_num, floor(datediff('day', CASE WHEN regexp_matches(substr(c.legal_person_id, 7, 8),
        '^[0-9]{{8}}$') THEN try_strptime(substr(c.legal_person_id, 7, 8), '%Y%m%d')::DATE END, DATE '2019-08-01')
        / 365) AS age FROM whitelist w JOIN companies c ON w.company_id = c.company_id),
{_dist_sql("j", "age", _OWNER_EDGES,
           "coalesce(sum(src.credit_limit), 0) AS total_limit, count(DISTINCT src.certificate_num) AS companies", "left")}
SELECT bin_lo, bin_hi, total_limit::DOUBLE AS total_limit, companies,
       {_ratio("total_limit", "companies", 2)} AS mean_limit, companies / sum(companies) OVER () AS share FROM d"""
BORROWER_ORDERS_SQL = """
WITH c AS (SELECT DISTINCT company_id FROM credit_grants WHERE id_no IN (SELECT id_no FROM bank_loans))
SELECT order_id, max(company_id) AS company_id, min(order_time) AS order_time, sum(pay_amt)::DOUBLE AS amount,
       count(*) AS lines FROM (SELECT DISTINCT * FROM trade_lines)
GROUP BY order_id HAVING max(company_id) IN (SELECT company_id FROM c)"""
