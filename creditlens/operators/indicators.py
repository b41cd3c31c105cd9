"""Trade indicators of a company, computed from its platform order lines.

The same builder serves the buyer side (key `company_id`), the seller side (key
`seller_id`, columns prefixed `sale_`), per-application scoring (key
`register_no, company_id`), company profiles (cleaned name) and category profiles.

Plan shape: every measure except the order gaps is one conditional aggregate in a
single `groupBy(keys).agg(...)`, so each line is read once and combined map-side
before the shuffle (a hot key costs one partial row per task).  Weekly and monthly
means are total / number of active buckets, which needs no second grouping level.
The order gaps come from `operators.gaps`, which splits each key by hour so that no
key is sorted in a single task.  Counts are of lines, not orders.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.dates import elapsed_days, month_bucket, week_bucket
from creditlens.functions.literals import as_datetime, ts_lit
from creditlens.functions.numeric import exact_ratio, round_even, safe_divide, to_double
from creditlens.operators.gaps import gap_statistics

# Order status vocabulary: finished, cancelled and other.
FINISHED = "已完成"
CANCELLED = "已取消"
OTHER = "其他"

TRAILING_DAYS = (30, 60, 90, 180)

GROUPS = ("span", "status", "cancel_amount", "rate", "cycle", "finish_amount", "discount",
          "send_gap", "receive_gap", "breadth", "weekly", "monthly", "trailing", "gaps")

# The 31 indicators of one side, in their customary order.
INDICATOR_COLUMNS = (
    "first_tran_time", "last_tran_time", "order_count", "order_cancel_count",
    "order_finish_count", "order_cancel_amt", "order_finish_rate", "order_avg_date",
    "order_finish_amt", "discount_count", "discount_amt", "send_gap_count", "send_gap_amt",
    "receive_gap_count", "receive_gap_amt", "prod_type_count", "week_num_orders",
    "week_amt_orders", "month_num_orders", "month_amt_orders",
    "num_30_orders", "amt_30_orders", "num_60_orders", "amt_60_orders",
    "num_90_orders", "amt_90_orders", "num_180_orders", "amt_180_orders",
    "avg_tran_day", "std_tran_day", "max_tran_day",
)
TIME_COLUMNS = ("first_tran_time", "last_tran_time")


@dataclass(frozen=True)
class IndicatorOptions:
    """Variants of the indicator definitions used by different reports.

    cancel_basis: 'status' sums payments of cancelled lines; 'negative' sums negative payments.
    other_as_cancelled: count status 'other' as cancelled (company profiles).
    net_shortfall: shortfall amounts sum every gap x price instead of positive ones only.
    with_coupon: discount is discount + coupon (a null in either drops the line).
    missing_gap: value of the gap statistics for a key without gaps (None keeps null).
    breadth: 'category' counts distinct categories; any other column name counts its
      distinct values instead (category profiles count companies).
    """
    cancel_basis: str = "status"
    other_as_cancelled: bool = False
    net_shortfall: bool = False
    with_coupon: bool = False
    missing_gap: float | None = 0.0
    breadth: str = "category"


BUYER = IndicatorOptions()
SELLER = IndicatorOptions(missing_gap=None)


def aggregates(groups: set[str], opts: IndicatorOptions, anchor: dt.datetime | None):
    st = F.col("order_status")
    t = F.col("order_time")
    pay = F.col("pay_amt")
    fin = st == FINISHED
    canc = (st == CANCELLED) | (st == OTHER) if opts.other_as_cancelled else st == CANCELLED
    fin_timed = fin & t.isNotNull()
    aggs: dict[str, Column] = {}

    if groups & {"span", "cycle"}:
        aggs["first_tran_time"] = F.min(t)
        aggs["last_tran_time"] = F.max(t)
    if groups & {"status", "rate", "cycle"}:
        aggs["order_count"] = F.count(st)
        aggs["order_cancel_count"] = F.count_if(canc)
        aggs["order_finish_count"] = F.count_if(fin)
    if "cancel_amount" in groups:
        cond = canc if opts.cancel_basis == "status" else pay < 0
        aggs["_cancel_amt"] = F.sum(F.when(cond, pay))
    if "finish_amount" in groups:
        aggs["_finish_amt"] = F.sum(F.when(fin, pay))
    if "discount" in groups:
        disc = F.col("discount_amt") + F.col("coupon_amt") if opts.with_coupon else F.col("discount_amt")
        aggs["discount_count"] = F.count_if(fin & (disc > 0))
        aggs["_discount_amt"] = F.sum(F.when(fin & (disc > 0), disc))
    for name, (a, b) in (("send_gap", ("order_num", "send_num")),
                         ("receive_gap", ("send_num", "receive_num"))):
        if name in groups:
            gap = F.col(a) - F.col(b)
            amt = gap * to_double("unit_price")
            aggs[f"{name}_count"] = F.count_if(fin & (gap > 0))
            amt_cond = fin if opts.net_shortfall else fin & (amt > 0)
            aggs[f"_{name}_amt"] = F.sum(F.when(amt_cond, amt))
    if "breadth" in groups:
        aggs["prod_type_count"] = F.count_distinct(F.when(fin, F.col(opts.breadth)))
    for name, bucket in (("week", week_bucket), ("month", month_bucket)):
        if ("weekly" if name == "week" else "monthly") in groups:
            aggs[f"_{name}_buckets"] = F.count_distinct(F.when(fin_timed, bucket(t)))
            aggs[f"_{name}_lines"] = F.count(F.when(fin_timed, pay))
            aggs[f"_{name}_amt"] = F.sum(F.when(fin_timed, pay))
    if "trailing" in groups:
        if anchor is None:
            raise ValueError("trailing activity needs an anchor time")
        for n in TRAILING_DAYS:
            cond = fin & (t >= ts_lit(anchor - dt.timedelta(days=n)))
            aggs[f"num_{n}_orders"] = F.count_if(cond)
            aggs[f"_amt_{n}"] = F.sum(F.when(cond, pay))
    return aggs


def finals(groups: set[str]) -> list[Column]:
    out: list[Column] = []
    zero = F.lit(0.0)
    if "span" in groups:
        out += [F.col("first_tran_time"), F.col("last_tran_time")]
    if "status" in groups:
        out += [F.col("order_count"), F.col("order_cancel_count"), F.col("order_finish_count")]
    if "cancel_amount" in groups:
        out.append(F.coalesce(to_double("_cancel_amt"), zero).alias("order_cancel_amt"))
    if "rate" in groups:
        out.append(exact_ratio("order_finish_count", "order_count", 4).alias("order_finish_rate"))
    if "cycle" in groups:
        span = elapsed_days("first_tran_time", "last_tran_time")
        out.append(round_even(safe_divide(span, F.col("order_count")), 1).alias("order_avg_date"))
    if "finish_amount" in groups:
        out.append(F.coalesce(to_double("_finish_amt"), zero).alias("order_finish_amt"))
    if "discount" in groups:
        out += [F.col("discount_count"), F.coalesce(to_double("_discount_amt"), zero).alias("discount_amt")]
    for name in ("send_gap", "receive_gap"):
        if name in groups:
            out += [F.col(f"{name}_count"), F.coalesce(F.col(f"_{name}_amt"), zero).alias(f"{name}_amt")]
    if "breadth" in groups:
        out.append(F.col("prod_type_count"))
    for name, group in (("week", "weekly"), ("month", "monthly")):
        if group in groups:
            nb = F.col(f"_{name}_buckets")
            num = exact_ratio(F.col(f"_{name}_lines"), nb, 0)
            amt = exact_ratio(F.coalesce(F.col(f"_{name}_amt"), F.lit(0)), nb, 2)
            out += [F.coalesce(num, zero).alias(f"{name}_num_orders"),
                    F.coalesce(amt, zero).alias(f"{name}_amt_orders")]
    if "trailing" in groups:
        for n in TRAILING_DAYS:
            out += [F.col(f"num_{n}_orders"),
                    F.coalesce(to_double(f"_amt_{n}"), zero).alias(f"amt_{n}_orders")]
    return out


def trade_indicators(lines: DataFrame, keys: list[str] | str = "company_id",
                     anchor: dt.datetime | dt.date | None = None,
                     groups: tuple[str, ...] | list[str] = GROUPS,
                     options: IndicatorOptions = BUYER, prefix: str = "") -> DataFrame:
    """Indicators per key over all lines whose key is not null.

    `groups` picks the measure families (see GROUPS); `anchor` is the as-of time of
    the trailing windows (lines at or after anchor - N days count, with no upper
    bound).  With `prefix`, every indicator column is renamed `prefix + name`.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    groups = set(groups)
    anchor_dt = as_datetime(anchor) if anchor is not None else None
    keyed = lines.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))

    aggs = aggregates(groups, options, anchor_dt)
    result = None
    if aggs:
        agg = keyed.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
        result = agg.select(*keys, *finals(groups))
    if "gaps" in groups:
        stats = _order_gap_indicators(keyed, keys, options)
        if result is None:
            result = keyed.select(*keys).distinct()
        fill = F.lit(options.missing_gap) if options.missing_gap is not None else F.lit(None)
        result = result.join(stats, keys, "left").select(
            *[F.col(c) for c in result.columns],
            *[F.coalesce(F.col(c), fill.cast("double")).alias(c)
              for c in ("avg_tran_day", "std_tran_day", "max_tran_day")])
    if prefix:
        result = result.select(*keys, *[F.col(c).alias(prefix + c) for c in result.columns if c not in keys])
    return result


def _order_gap_indicators(keyed: DataFrame, keys: list[str], opts: IndicatorOptions) -> DataFrame:
    """avg, std and max of day gaps between consecutive distinct finished orders."""
    events = (keyed.where((F.col("order_status") == FINISHED) & F.col("order_time").isNotNull())
                   .select(*keys, "order_id", "order_time"))
    stats = gap_statistics(events, keys, "order_time", gap_digits=2, distinct_by=["order_id"])
    # One gap has no sample deviation; the indicator reports 0 there.
    return stats.select(
        *keys,
        F.col("gap_mean").alias("avg_tran_day"),
        F.when(F.col("gaps") >= 1, F.coalesce(F.col("gap_std"), F.lit(0.0))).alias("std_tran_day"),
        F.col("gap_max").alias("max_tran_day"),
    )


def buyer_indicators(lines: DataFrame, anchor, options: IndicatorOptions = BUYER) -> DataFrame:
    """All 31 buyer-side indicators, one row per buying company_id."""
    return trade_indicators(lines, "company_id", anchor, GROUPS, options).select(
        "company_id", *INDICATOR_COLUMNS)


def seller_indicators(lines: DataFrame, anchor, options: IndicatorOptions = SELLER) -> DataFrame:
    """All 31 seller-side indicators, prefixed sale_, keyed by seller_id."""
    return trade_indicators(lines, "seller_id", anchor, GROUPS, options, prefix="sale_").select(
        "seller_id", *["sale_" + c for c in INDICATOR_COLUMNS])


def company_indicators(purchases: DataFrame, sales: DataFrame, anchor,
                       buyer_options: IndicatorOptions = BUYER,
                       seller_options: IndicatorOptions = SELLER) -> DataFrame:
    """62 indicators per company: buyer side left-joined with its seller side.

    Companies that only sell are not in the population.  Both sides are aggregated
    (one row per company) before the join, so the join moves only indicator rows.
    When both sides come from the same lines, they are computed in one pass (see
    `two_sided_indicators`).
    """
    if purchases is sales:
        return two_sided_indicators(purchases, anchor, GROUPS, GROUPS, buyer_options, seller_options).select(
            "company_id", *INDICATOR_COLUMNS, *["sale_" + c for c in INDICATOR_COLUMNS])
    buy = buyer_indicators(purchases, anchor, buyer_options)
    sell = seller_indicators(sales, anchor, seller_options).withColumnRenamed("seller_id", "company_id")
    return buy.join(sell, "company_id", "left")


def _same_measures(a: IndicatorOptions, b: IndicatorOptions) -> bool:
    return replace(a, missing_gap=None) == replace(b, missing_gap=None)


def two_sided_indicators(lines: DataFrame, anchor, buy_groups, sell_groups,
                         buyer_options: IndicatorOptions = BUYER,
                         seller_options: IndicatorOptions = SELLER,
                         since: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """Buyer indicators of every buying company with its seller indicators (prefixed sale_).

    Each line is read once and emitted in both roles, (role 0, buyer id) and (role 1,
    seller id); one aggregation keyed by (role, company) serves both sides, and only
    the per-company results are merged.  Companies that only sell are not included.
    With `since` = (purchase start, sale start), each role keeps only lines with an
    order time strictly after its own start.
    """
    buy_groups, sell_groups = set(buy_groups) or {"status"}, set(sell_groups)
    t = F.col("order_time")
    if since is not None:
        # The earlier start reaches the Parquet scan as a pushed filter.
        lines = lines.where(t > ts_lit(min(since)))
    if not sell_groups or not _same_measures(buyer_options, seller_options):
        purchases = lines.where(t > ts_lit(since[0])) if since is not None else lines
        buy = trade_indicators(purchases, "company_id", anchor, tuple(buy_groups), buyer_options)
        if not sell_groups:
            return buy
        sales = lines.where(t > ts_lit(since[1])) if since is not None else lines
        sell = trade_indicators(sales, "seller_id", anchor, tuple(sell_groups), seller_options, prefix="sale_")
        return buy.join(sell.withColumnRenamed("seller_id", "company_id"), "company_id", "left")
    roles = F.explode(F.array(F.struct(F.lit(0).alias("_role"), F.col("company_id").alias("_key")),
                              F.struct(F.lit(1).alias("_role"), F.col("seller_id").alias("_key"))))
    both = lines.select("*", roles.alias("_r")).select("*", "_r._role", "_r._key").drop("_r")
    if since is not None:
        both = both.where(F.when(F.col("_role") == 0, t > ts_lit(since[0])).otherwise(t > ts_lit(since[1])))
    keys = ["_role", "_key"]
    stats = trade_indicators(both, keys, anchor, tuple(buy_groups | sell_groups), replace(buyer_options, missing_gap=None))
    gap_cols = ("avg_tran_day", "std_tran_day", "max_tran_day")

    def side_columns(role: int, groups: set[str], options: IndicatorOptions, prefix: str) -> list:
        cols = [c for c in stats.columns if c not in keys and INDICATOR_GROUP.get(c) in groups]
        fill = options.missing_gap
        out = []
        for c in cols:
            v = F.col(c)
            if c in gap_cols and fill is not None:
                v = F.coalesce(v, F.lit(float(fill)))
            out.append((prefix + c, v.alias(prefix + c)))
        return out

    def names_of(cols: list) -> list[str]:
        return [name for name, _ in cols]

    buy_cols, sell_cols = side_columns(0, buy_groups, buyer_options, ""), side_columns(1, sell_groups, seller_options, "sale_")
    # One row per (role, company) becomes one row per company: regrouping keeps the
    # role aggregate a single computation, where filtering it twice would repeat it.
    role = F.col("_role")
    merged = stats.groupBy(F.col("_key").alias("company_id")).agg(
        F.max(F.when(role == 0, F.struct(*[c for _, c in buy_cols]))).alias("_buy"),
        F.max(F.when(role == 1, F.struct(*[c for _, c in sell_cols]))).alias("_sell"))
    return merged.where(F.col("_buy").isNotNull()).select(
        "company_id", *[F.col(f"_buy.{c}").alias(c) for c in names_of(buy_cols)],
        *[F.col(f"_sell.{c}").alias(c) for c in names_of(sell_cols)])


NUMERIC_INDICATORS = tuple(c for c in INDICATOR_COLUMNS if c not in TIME_COLUMNS)
ALL_NUMERIC_INDICATORS = NUMERIC_INDICATORS + tuple("sale_" + c for c in NUMERIC_INDICATORS)


# Measure family of each indicator, so that a job computes only what it reads.
INDICATOR_GROUP = {
    "first_tran_time": "span", "last_tran_time": "span",
    "order_count": "status", "order_cancel_count": "status", "order_finish_count": "status",
    "order_cancel_amt": "cancel_amount", "order_finish_rate": "rate", "order_avg_date": "cycle",
    "order_finish_amt": "finish_amount", "discount_count": "discount", "discount_amt": "discount",
    "send_gap_count": "send_gap", "send_gap_amt": "send_gap",
    "receive_gap_count": "receive_gap", "receive_gap_amt": "receive_gap",
    "prod_type_count": "breadth",
    "week_num_orders": "weekly", "week_amt_orders": "weekly",
    "month_num_orders": "monthly", "month_amt_orders": "monthly",
    **{f"{kind}_{n}_orders": "trailing" for n in TRAILING_DAYS for kind in ("num", "amt")},
    "avg_tran_day": "gaps", "std_tran_day": "gaps", "max_tran_day": "gaps",
}


def groups_for(names) -> tuple[set[str], set[str]]:
    """Measure families needed on the buyer and the seller side for indicator names."""
    buy, sell = set(), set()
    for name in names:
        if name.startswith("sale_"):
            sell.add(INDICATOR_GROUP[name[5:]])
        else:
            buy.add(INDICATOR_GROUP[name])
    return buy, sell
