"""Trade indicators as of many days at once.

Scoring an application as of its own day needs the company's lines in a window that ends
that day.  Reading all lines once per application would repeat a busy company's ledger for each
of them.  Instead the lines are reduced once to one row per role, company and half-day, from
which every window can be put together: sums and counts add up, times and distinct months
combine, and each row knows the gap to the row before it.  A window thus reads a few hundred small
rows at most, however many lines the company has.

Windows begin just after midnight of their first day and end just before midnight of the as-of day.
Lines at midnight sharp therefore have rows of their own: the place of a line is twice its day
number, plus one unless it is at midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.dates import month_bucket, week_bucket
from creditlens.operators import indicators as ind
from creditlens.operators.gaps import gap_measures, gap_sums, linked_buckets
from creditlens.session import materialize

#: Families whose measures of half-days add up to those of a window.
ADDITIVE = {"span", "status", "cancel_amount", "finish_amount", "discount", "send_gap", "receive_gap"}
GAP_DIGITS = 2
GAP_COLUMNS = {"gap_mean": "avg_tran_day", "gap_std": "std_tran_day", "gap_max": "max_tran_day"}
KEYS = ["role", "company", "place"]


def place_of(time: Column) -> Column:
    midnight = F.date_trunc("day", time)
    return F.unix_date(time.cast("date")) * 2 + F.when(time == midnight, 0).otherwise(1)


def daily_activity(lines: DataFrame) -> DataFrame:
    """Reduce order lines to one saved row per role (0 buyer, 1 seller), company and half-day.

    Lines without an order time, and roles without a company, are left out.  The result serves
    any number of `indicators_as_of` calls.
    """
    role = F.inline(F.array(F.struct(F.lit(0).alias("role"), F.col("company_id").alias("company")),
                            F.struct(F.lit(1).alias("role"), F.col("seller_id").alias("company"))))
    both = (lines.where("order_time is not null").select("*", role).where("company is not null")
            .withColumn("place", place_of(F.col("order_time"))))
    finished = F.col("order_status") == ind.FINISHED
    sums = {name: column.alias(name) for name, column in ind.aggregates(ADDITIVE, ind.BUYER, None).items()}
    rows = both.groupBy(*KEYS).agg(
        *sums.values(), F.count("*").alias("lines"), F.count(F.when(finished, F.col("pay_amt"))).alias("paid_lines"),
        F.collect_set(F.when(finished, F.col("category"))).alias("categories"))

    events = both.where(finished).select("role", "company", "order_id", "order_time")
    bucket = F.struct(place_of(F.col("_t")).alias("place"), F.date_trunc("hour", "_t").alias("hour"))
    hours = linked_buckets(events, ["role", "company"], "order_time", bucket, gap_digits=GAP_DIGITS, distinct_by=["order_id"])
    inner = F.when(F.col("_before.place") == F.col("_b.place"), F.col("_a"))
    first = F.col("_before").isNull() | (F.col("_before.place") != F.col("_b.place"))
    gaps = (hours.withColumn("place", F.col("_b.place")).groupBy(*KEYS)
            .agg(*gap_sums(inner), F.max(F.when(first, F.col("_a"))).alias("link"),
                 F.max(F.when(first, F.col("_before.place"))).alias("link_place")))
    renamed = {"gaps": "_n", "_S1": "_s1", "_S2": "_s2", "_max": "_mx", "_min": "_mn"}
    return materialize(rows.join(gaps.withColumnsRenamed(renamed), KEYS, "left"), "daily-activity")


def _window_sums(start: Column, as_of: Column) -> dict[str, Column]:
    """Every measure of a window from its half-day rows, named as if counted from the lines."""
    def day(place: str) -> Column:
        return F.date_from_unix_date(F.floor(F.col(place) / 2).cast("int"))

    worked = F.col("order_finish_count") > 0
    linked = F.col("link_place") > start
    # A month is counted at its first half-day with finished lines: the one before, which each row knows, is in another
    # month or outside.  Weeks need a set, as the last days of December may count to the first week of their own year.
    same_month = linked & (month_bucket(day("link_place")) == month_bucket(day("place")))
    out = {name: F.sum(name) for name in ind.aggregates(ADDITIVE, ind.BUYER, None)}
    out |= {"first_tran_time": F.min("first_tran_time"), "last_tran_time": F.max("last_tran_time"), "lines": F.sum("lines"),
            "prod_type_count": F.size(F.array_distinct(F.flatten(F.collect_list("categories")))).cast("long")}
    buckets = {"week": F.size(F.collect_set(F.when(worked, week_bucket(day("place"))))).cast("long"),
               "month": F.count_if(worked & ~F.coalesce(same_month, F.lit(False)))}
    for name, count in buckets.items():
        out |= {f"_{name}_buckets": count, f"_{name}_lines": F.sum("paid_lines"), f"_{name}_amt": F.sum("_finish_amt")}
    for n in ind.TRAILING_DAYS:
        recent = F.col("place") >= (F.unix_date(as_of) - n) * 2
        out |= {f"num_{n}_orders": F.sum(F.when(recent, F.col("order_finish_count")).otherwise(0)),
                f"_amt_{n}": F.sum(F.when(recent, F.col("_finish_amt")))}
    # The gap to an earlier half-day counts only if that lies in the window too.
    link = F.when(linked, F.col("link"))
    return out | {name: column for name, column in zip(("gaps", "_S1", "_S2", "_max", "_min"), gap_sums(link), strict=True)}


def indicators_as_of(daily: DataFrame, requests: DataFrame, key: str, buy_years: int, sale_years: int) -> DataFrame:
    """All indicators of each request (`key`, company_id, as_of) over the years before its day.

    Purchases count from `buy_years` and sales from `sale_years` calendar years before as_of, that
    midnight excluded, up to before as_of.  Returns the columns of `requests`, purchase_lines and
    sale_lines (0 without any), the buyer-side indicators and the seller side's (prefixed
    sale_); a side without lines has nulls.  `key` identifies a request;
    requests of one company and day share a window, and a null company has no lines.
    """
    asked = requests.select("company_id", "as_of").distinct()
    found = window_indicators(daily, asked, buy_years, sale_years).withColumnsRenamed({"company_id": "_company", "as_of": "_as_of"})
    out = requests.join(found, (F.col("company_id") == F.col("_company")) & (F.col("as_of") == F.col("_as_of")), "left")
    counts = ["purchase_lines", "sale_lines"]
    return out.select(*[requests[c] for c in requests.columns], *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                      *[found[c] for c in found.columns if c not in (*counts, "_company", "_as_of")])


def window_indicators(daily: DataFrame, asked: DataFrame, buy_years: int, sale_years: int) -> DataFrame:
    """The indicators of `indicators_as_of` for each company and day (company_id, as_of) of `asked` that has lines.

    All half-days of a company meet in one task, which puts all of its windows together; only the finished
    indicators that a caller selects are computed.
    """
    as_of = F.col("_as_of")
    years = F.when(F.col("role") == 0, buy_years).otherwise(sale_years)
    start = F.unix_date(F.add_months(as_of, -12 * years)) * 2
    asked = asked.select(F.col("company_id").alias("company"), F.col("as_of").alias("_as_of"))
    window = ["company", "_as_of"]
    inside = (F.col("place") > start) & (F.col("place") < F.unix_date(as_of) * 2)
    sums = (daily.join(asked.hint("merge"), "company").where(inside).withColumn("_start", start).groupBy(*window, "role")
            .agg(*[column.alias(name) for name, column in _window_sums(F.col("_start"), as_of).items()]))
    measures = sums.select("*", *gap_measures(float(10 ** GAP_DIGITS))).select(
        *window, "role", "lines", *ind.finals(set(ind.GROUPS) - {"gaps"}),
        *[F.when(F.col("gaps") > 0, F.coalesce(F.col(c), F.lit(0.0))).alias(name) for c, name in GAP_COLUMNS.items()])
    columns = ["lines", *ind.INDICATOR_COLUMNS]
    sides = measures.groupBy(*window).agg(*[
        F.max(F.when(F.col("role") == role, F.col(c))).alias(side + c) for role, side in ((0, "_buy_"), (1, "_sell_")) for c in columns])
    # A buyer without gaps has 0 days between orders; a seller without gaps has none.
    return sides.select(
        F.col("company").alias("company_id"), as_of.alias("as_of"),
        F.coalesce("_buy_lines", F.lit(0)).alias("purchase_lines"), F.coalesce("_sell_lines", F.lit(0)).alias("sale_lines"),
        *[(F.when(F.col("_buy_lines").isNotNull(), F.coalesce(F.col(f"_buy_{c}"), F.lit(0.0))) if c in GAP_COLUMNS.values()
           else F.col(f"_buy_{c}")).alias(c) for c in ind.INDICATOR_COLUMNS],
        *[F.col(f"_sell_{c}").alias(f"sale_{c}") for c in ind.INDICATOR_COLUMNS])
