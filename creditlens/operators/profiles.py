"""Company, category and financing-request profiles.

The trade profiles reuse the indicator builder with a different key and options;
the financing profiles are conditional aggregates keyed by the cleaned company
name, with test accounts removed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.dates import month_bucket, week_bucket
from creditlens.functions.numeric import exact_ratio, round_even, safe_divide, to_double
from creditlens.functions.text import clean_name, has_test_marker
from creditlens.operators import indicators as ind
from creditlens.operators.merchants import order_lines

# Financing request statuses: cancelled, terminated, settled, running (in loan
# period), awaiting payout and overdue.
LOAN_CANCELLED = "已取消"
LOAN_TERMINATED = "已终止"
LOAN_SETTLED = "已结清"
LOAN_RUNNING = "贷款期"
LOAN_AWAITING = "待放款"
LOAN_OVERDUE = "逾期"

COMPANY_PROFILE = ind.IndicatorOptions(other_as_cancelled=True, net_shortfall=True)
CATEGORY_PROFILE = ind.IndicatorOptions(other_as_cancelled=True, net_shortfall=True, breadth="company_id")

COMPANY_GROUPS = ("span", "status", "rate", "cycle", "finish_amount", "discount", "send_gap", "receive_gap",
                  "breadth", "weekly", "monthly", "trailing", "gaps")
CATEGORY_GROUPS = ("span", "status", "rate", "cycle", "finish_amount", "discount", "send_gap", "receive_gap",
                   "breadth", "weekly", "monthly")


def company_profile(lines: DataFrame, as_of) -> DataFrame:
    """Trade indicators by cleaned buyer name (test accounts removed).

    Status 'other' counts as cancelled, shortfall amounts are net, and there is no
    cancelled amount.
    """
    named = (lines.where(F.col("buyer_name").isNotNull() & ~has_test_marker("buyer_name"))
                  .withColumn("company_name", clean_name("buyer_name")))
    return ind.trade_indicators(named, "company_name", as_of, COMPANY_GROUPS, COMPANY_PROFILE)


def category_profile(lines: DataFrame) -> DataFrame:
    """Trade indicators by category; breadth counts distinct companies; no trailing or gaps."""
    out = ind.trade_indicators(lines, "category", None, CATEGORY_GROUPS, CATEGORY_PROFILE)
    return out.withColumnRenamed("prod_type_count", "company_count")


def industry_average_row(profile: DataFrame, key: str, label: str = "行业平均") -> DataFrame:
    """Append an industry row: earliest first time, latest last time, plain mean (4 dp) of the rest.

    Measures become doubles, so that the mean of a count keeps its fraction.  The label means "industry average".
    """
    aggs = []
    times = (key, "first_tran_time", "last_tran_time")
    profile = profile.select(*[c if c in times else F.col(c).cast("double").alias(c) for c in profile.columns])
    for f in profile.schema.fields:
        if f.name == key:
            continue
        if f.name == "first_tran_time":
            aggs.append(F.min(f.name).alias(f.name))
        elif f.name == "last_tran_time":
            aggs.append(F.max(f.name).alias(f.name))
        else:
            aggs.append(round_even(F.avg(f.name), 4).alias(f.name))
    row = profile.agg(*aggs).withColumn(key, F.lit(label))
    return profile.unionByName(row.select(*profile.columns))


def financing_requests(requests: DataFrame) -> DataFrame:
    """Requests of real companies keyed by cleaned name (test accounts and null names removed)."""
    return (requests.where(F.col("company_name").isNotNull() & ~has_test_marker("company_name"))
                    .withColumn("company_name", clean_name("company_name")))


def loan_application_funnel(requests: DataFrame) -> DataFrame:
    """Per company: first and last request, counts by status and the completion rate (4 dp)."""
    st = F.col("loan_status")
    g = financing_requests(requests).groupBy("company_name").agg(
        F.min("request_time").alias("first_request"), F.max("request_time").alias("last_request"),
        F.count("*").alias("requests"),
        F.count_if(st == LOAN_CANCELLED).alias("cancelled"), F.count_if(st == LOAN_TERMINATED).alias("terminated"),
        F.count_if(st == LOAN_SETTLED).alias("settled"), F.count_if(st == LOAN_RUNNING).alias("running"))
    closed = F.col("settled") + F.col("terminated") + F.col("cancelled")
    return g.withColumn("completion_rate", exact_ratio("settled", closed, 4))


def _paid_out(requests: DataFrame) -> DataFrame:
    return financing_requests(requests).where(F.col("loan_status").isin(LOAN_SETTLED, LOAN_OVERDUE))


def loan_overdue_profile(requests: DataFrame) -> DataFrame:
    """Per company on settled or overdue loans: principal, mean rate, penalty, and penalty share."""
    g = _paid_out(requests).groupBy("company_name").agg(
        to_double(F.sum("loan_amt")).alias("principal"), F.avg("overdue_rate").alias("mean_rate"),
        to_double(F.sum("overdue_interest")).alias("penalty"),
        F.count_if(F.col("overdue_interest") > 0).alias("with_penalty"),
        F.count_if(F.col("loan_status") == LOAN_SETTLED).alias("_settled"))
    return g.select("company_name", "principal", "mean_rate", "penalty", "with_penalty",
                    safe_divide("with_penalty", "_settled").alias("penalty_share"))


def loan_activity(requests: DataFrame) -> DataFrame:
    """Per company: mean loans (0 dp) and amount (2 dp) per active week and per active month."""
    rows = _paid_out(requests).where(F.col("loan_time").isNotNull())
    t = F.col("loan_time")
    g = rows.groupBy("company_name").agg(
        F.count("*").alias("_n"), F.sum("loan_amt").alias("_amt"),
        F.count_distinct(week_bucket(t)).alias("_weeks"), F.count_distinct(month_bucket(t)).alias("_months"))
    amt = F.coalesce(F.col("_amt"), F.lit(0))
    return g.select("company_name",
                    exact_ratio("_n", "_weeks", 0).alias("week_loans"),
                    exact_ratio(amt, F.col("_weeks"), 2).alias("week_amount"),
                    exact_ratio("_n", "_months", 0).alias("month_loans"),
                    exact_ratio(amt, F.col("_months"), 2).alias("month_amount"))


def daily_vs_industry(lines: DataFrame, company_id: int | None = None) -> DataFrame:
    """One company's daily finished amount and count beside the mean of buyers active that day.

    Without `company_id` the focus is the buyer with most finished lines (ties to the
    smaller id).  Days are those with any finished line; the focus shows 0 when idle.
    """
    fin = lines.where((F.col("order_status") == ind.FINISHED) & F.col("company_id").isNotNull()
                      & F.col("order_time").isNotNull())
    daily = fin.groupBy("company_id", F.to_date("order_time").alias("day")).agg(
        F.coalesce(to_double(F.sum("pay_amt")), F.lit(0.0)).alias("_amt"), F.count("*").alias("_lines"))
    if company_id is None:
        # A top-1 pick: one value, computed once and inlined into the daily aggregate.
        focus = (fin.groupBy("company_id").agg(F.count("*").alias("_c"))
                    .orderBy(F.col("_c").desc(), F.col("company_id")).limit(1).select("company_id").scalar())
    else:
        focus = F.lit(company_id).cast("long")
    is_focus = F.col("company_id") == focus
    return daily.groupBy("day").agg(
        F.avg("_amt").alias("industry_amount"), F.avg(F.col("_lines").cast("double")).alias("industry_lines"),
        F.coalesce(F.sum(F.when(is_focus, F.col("_amt"))), F.lit(0.0)).alias("company_amount"),
        F.coalesce(F.sum(F.when(is_focus, F.col("_lines"))), F.lit(0)).cast("long").alias("company_lines"))


def reconcile_financed_orders(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order that financing was requested for, against the order ledger.

    `found` tells whether the ledger has it, `cancelled` whether all its lines are cancelled,
    and `excess` by how much the money lent exceeds the order's value; an unknown order is worth 0.
    """
    asked = requests.groupBy("order_id").agg(
        F.count("*").alias("requests"), F.coalesce(F.sum("request_amt"), F.lit(0)).alias("requested"),
        F.coalesce(F.sum("loan_amt"), F.lit(0)).alias("lent"))
    off = F.coalesce(F.col("order_status") == ind.CANCELLED, F.lit(False))
    ledger = order_lines(lines, "pay_amt", "order_status").groupBy("order_id").agg(
        F.coalesce(F.sum("pay_amt"), F.lit(0)).alias("order_amount"), F.every(off).alias("cancelled"),
        F.lit(True).alias("found"))
    worth = F.coalesce("order_amount", F.lit(0))
    return asked.join(ledger, "order_id", "left").select(
        "order_id", "requests", to_double("requested").alias("requested"), to_double("lent").alias("lent"),
        F.coalesce("found", F.lit(False)).alias("found"), to_double("order_amount").alias("order_amount"), "cancelled",
        to_double(F.greatest(F.col("lent") - worth, F.lit(0))).alias("excess"))
