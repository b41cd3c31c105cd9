"""Credit scorecard: bounds, normalisation, weighted score, rank, grade, limit, decision.

Scoring is one wide projection per company (or application): bounds arrive as a
single broadcast row, and weights, bands and rules are literals read from the small
policy tables, so the whole chain stays in whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.numeric import round_even, safe_divide, to_double
from creditlens.functions.policy import DEFAULT_RULES, Band, Comparison, CreditRules, Weight
from creditlens.operators.ranking import dense_rank_desc

BOUNDS_DIGITS = 4


# ---------------------------------------------------------------- bounds ----

def indicator_bounds(indicators: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Calibration snapshot: max, min and mean (4 dp) of each indicator, skipping nulls.

    Long form, one row per indicator: index_name, max, min, avg.  The indicators are
    unpivoted to (index_name, value) rows and aggregated by name, which combines
    map-side into one partial row per indicator and task.
    """
    values = indicators.select(*[to_double(c).alias(c) for c in columns])
    long = values.unpivot([], list(columns), "index_name", "_x")
    g = long.groupBy("index_name").agg(F.max("_x").alias("_max"), F.min("_x").alias("_min"),
                                       exact_mean(F.col("_x")).alias("_avg"))
    return g.select("index_name", round_even(F.col("_max"), BOUNDS_DIGITS).alias("max"),
                    round_even(F.col("_min"), BOUNDS_DIGITS).alias("min"),
                    round_even(F.col("_avg"), BOUNDS_DIGITS).alias("avg"))


def widen_bounds(bounds: DataFrame, indicators: DataFrame, weights: list[Weight]) -> DataFrame:
    """Extend stored min and max to cover new indicator values (4 dp), weighted indicators only.

    Every new row counts, and null indicators count as 0.  The mean is unchanged and
    indicators without a weight keep their stored bounds.
    """
    names = [w.name for w in weights if w.name in indicators.columns]
    if not names:
        return bounds
    new = indicator_bounds(indicators.select(*[F.coalesce(to_double(n), F.lit(0.0)).alias(n) for n in names]),
                           names).select("index_name", F.col("max").alias("_nmax"), F.col("min").alias("_nmin"))
    joined = bounds.join(F.broadcast(new), "index_name", "left")
    return joined.select(
        "index_name",
        round_even(F.greatest("max", "_nmax"), BOUNDS_DIGITS).alias("max"),
        round_even(F.least("min", "_nmin"), BOUNDS_DIGITS).alias("min"),
        F.col("avg"),
    )


def running_bounds(bounds: DataFrame, indicators: DataFrame, weights: list[Weight],
                   order_cols: list[str], key_cols: list[str]) -> DataFrame:
    """Bounds each row sees when rows are scored one by one in `order_cols` order.

    Row i sees the stored bounds widened by rows 1..i.  Running extremes are computed
    per (indicator, arrival day) in parallel and combined with the extremes of all
    earlier days, so no indicator's whole history is sorted in one task.
    Output: key_cols, index_name, min, max, avg.
    """
    names = [w.name for w in weights if w.name in indicators.columns]
    long = indicators.select(
        *key_cols, *order_cols,
        F.inline(F.array(*[F.struct(F.lit(n).alias("index_name"),
                                    F.coalesce(to_double(n), F.lit(0.0)).alias("x")) for n in names])))
    long = long.withColumn("_day", F.to_date(F.col(order_cols[0])))
    w_in = (Window.partitionBy("index_name", "_day").orderBy(*order_cols, *key_cols)
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = long.withColumn("_rmin", F.min("x").over(w_in)).withColumn("_rmax", F.max("x").over(w_in))
    daily = long.groupBy("index_name", "_day").agg(F.min("x").alias("_dmin"), F.max("x").alias("_dmax"))
    w_days = Window.partitionBy("index_name").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = daily.select("index_name", "_day",
                          F.min("_dmin").over(w_days).alias("_bmin"),
                          F.max("_dmax").over(w_days).alias("_bmax"))
    out = (within.join(before, ["index_name", "_day"])
                 .join(F.broadcast(bounds), "index_name", "left"))
    return out.select(
        *key_cols, "index_name",
        round_even(F.least("min", "_bmin", "_rmin"), BOUNDS_DIGITS).alias("min"),
        round_even(F.greatest("max", "_bmax", "_rmax"), BOUNDS_DIGITS).alias("max"),
        F.col("avg"),
    )


def bounds_row(bounds: DataFrame, names: list[str]) -> DataFrame:
    """Pivot the long bounds table into one row with `<name>__min/max/avg` columns."""
    return bounds_rows(bounds, names, [])


def bounds_rows(bounds: DataFrame, names: list[str], key_cols: list[str]) -> DataFrame:
    """Pivot a long bounds table that has bounds per key into one such row for each key."""
    b = bounds.where(F.col("index_name").isin(names))
    row = b.groupBy(*key_cols).pivot("index_name", names).agg(
        F.first("min").alias("min"), F.first("max").alias("max"), F.first("avg").alias("avg"))
    return row.select(*key_cols, *[F.col(f"{n}_{s}").alias(f"{n}__{s}") for n in names for s in ("min", "max", "avg")])


# --------------------------------------------------------- normalisation ----

def _normalized(x: Column, mn: Column, mx: Column, mean: Column, direction: str,
                digits: int | None, equal: dict[str, float]) -> Column:
    rng = mx - mn
    if direction == "max":
        raw = F.abs(safe_divide(x - mn, rng))
    elif direction == "min":
        raw = F.abs(safe_divide(mx - x, rng))
    elif direction == "avg":
        raw = F.abs(safe_divide(F.lit(1.0) - F.abs(x - mean), rng))
    else:
        raise ValueError(f"unknown direction {direction!r}")
    val = round_even(raw, digits) if digits is not None else raw
    return F.when(mx == mn, F.lit(equal[direction])).otherwise(val)


# Value of a normalised indicator when max equals min, per direction.
EQUAL_BOUNDS = {"max": 0.0, "min": 1.0, "avg": 1.0}


def normalize(indicators: DataFrame, bounds_one_row: DataFrame, weights: list[Weight],
              key_cols: list[str], digits: int | None = 4,
              equal: dict[str, float] = EQUAL_BOUNDS, directions=("max", "min", "avg")) -> DataFrame:
    """Normalise each weighted indicator against one row of bounds (not clipped).

    Null indicators count as 0.  Output: key_cols and one `n_<name>` column per weight.
    """
    # Three bounds per indicator make a wide row; one scalar subquery per column would cost
    # more to plan and run than streaming every row past the single broadcast bounds row.
    j = indicators.crossJoin(F.broadcast(bounds_one_row))
    return j.select(*key_cols, *normalized_columns([w for w in weights if w.direction in directions], digits, equal))


def normalized_columns(weights: list[Weight], digits: int | None = 4,
                       equal: dict[str, float] = EQUAL_BOUNDS) -> list[Column]:
    """One `n_<name>` column per weight, for rows that hold each indicator beside its bounds."""
    return [_normalized(F.coalesce(to_double(w.name), F.lit(0.0)), F.col(f"{w.name}__min"), F.col(f"{w.name}__max"),
                        F.col(f"{w.name}__avg"), w.direction, digits, equal).alias(f"n_{w.name}") for w in weights]


def exact_mean(x) -> Column:
    """Mean of a double column summed as decimals, so it does not depend on row order."""
    return F.avg(x.cast("decimal(38,18)")).cast("double")


def batch_bounds(indicators: DataFrame, names: list[str], by: list[str] | None = None) -> DataFrame:
    """Min, max and mean over the batch itself, nulls counted as 0: one row, or one per value of `by`."""
    aggs = []
    for n in names:
        x = F.coalesce(to_double(n), F.lit(0.0))
        aggs += [F.min(x).alias(f"{n}__min"), F.max(x).alias(f"{n}__max"), exact_mean(x).alias(f"{n}__avg")]
    return indicators.groupBy(*(by or [])).agg(*aggs)


def weighted_score(normalized: DataFrame, weights: list[Weight], key_cols: list[str],
                   digits: int = 4) -> DataFrame:
    """score = sum of weight x normalised value (4 dp); missing terms are skipped."""
    terms = [F.coalesce(F.col(f"n_{w.name}") * F.lit(w.weight), F.lit(0.0))
             for w in weights if f"n_{w.name}" in normalized.columns]
    total = reduce(lambda a, b: a + b, terms) if terms else F.lit(0.0)
    return normalized.select(*key_cols, round_even(total, digits).alias("score"))


def score_rank(scores: DataFrame, score_col: str = "score") -> DataFrame:
    """Dense rank of scores, highest first, taken before any clamping."""
    return dense_rank_desc(scores, score_col, "score_rank")


# ------------------------------------------------------------ grades ----

def clamp_score(scores: DataFrame, policy: str = "clamp100", score_col: str = "score") -> DataFrame:
    """Out-of-range score policy.

    clamp100 / clamp90 limit the score to [0, 100] / [0, 90]; mark_n leaves in-range
    scores alone and marks others as 0.0001 with grade 'N' (column `exception_grade`).
    """
    s = F.col(score_col)
    if policy in ("clamp100", "clamp90"):
        top = 100.0 if policy == "clamp100" else 90.0
        return scores.withColumn("clamped_score", F.least(F.greatest(s, F.lit(0.0)), F.lit(top)))
    if policy == "mark_n":
        bad = (s < 0) | (s > 100)
        return (scores.withColumn("clamped_score", F.when(bad, F.lit(0.0001)).otherwise(s))
                      .withColumn("exception_grade", F.when(bad, F.lit("N"))))
    raise ValueError(f"unknown policy {policy!r}")


def grade_fixed(score: Column) -> Column:
    """E (0,15], D (15,30], C (30,45], B (45,60], A (60,100]; 0 has no grade."""
    return (F.when((score > 0) & (score <= 15), "E").when((score > 15) & (score <= 30), "D")
             .when((score > 30) & (score <= 45), "C").when((score > 45) & (score <= 60), "B")
             .when((score > 60) & (score <= 100), "A"))


def grade_by_bands(score: Column, bands: list[Band]) -> tuple[Column, Column]:
    """(grade, ceiling) of the first band, by priority, whose interval holds the score."""
    grade = None
    ceiling = None
    for b in bands:
        cond = b.contains(score)
        grade = F.when(cond, F.lit(b.grade)) if grade is None else grade.when(cond, F.lit(b.grade))
        cl = F.lit(b.ceiling).cast("decimal(18,2)")
        ceiling = F.when(cond, cl) if ceiling is None else ceiling.when(cond, cl)
    if grade is None:
        return F.lit(None).cast("string"), F.lit(None).cast("decimal(18,2)")
    return grade, ceiling


def passing_grades(bands: list[Band]) -> list[str]:
    """Grades whose band result is '0' (pass)."""
    return [b.grade for b in bands if str(b.result).strip() == "0"]


# ---------------------------------------------------------- decisions ----

FIXED_RULES = CreditRules(as_of=None, **DEFAULT_RULES)

# What a remark begins with, by the check that failed: score grade, monthly purchase orders,
# monthly sale orders, monthly purchase amount.
REMARK_OPENINGS = {"grade": "评分等级", "buy": "月均采购订单", "sale": "月均销售订单", "ratio": "月均采购金额"}


def _num_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def decide(grade: Column, buy: Column, sale: Column, ceiling: Column, passing: list[str],
           rules: CreditRules = FIXED_RULES) -> list[Column]:
    """Limit, decision, reason and remark from grade and monthly purchase and sale amounts.

    decision 0 (approved) needs a passing grade and buy, sale and buy/sale ratio to
    satisfy the rules; reason is the first failing check ('grade', 'buy', 'sale',
    'ratio').  The limit is the least of buy x multiple, sale x multiple and the
    grade ceiling (a missing ceiling does not cap), 4 dp, and 0 when rejected.
    """
    b = F.coalesce(to_double(buy), F.lit(0.0))
    s = F.coalesce(to_double(sale), F.lit(0.0))
    ratio = safe_divide(b, s)
    grade_ok = F.coalesce(grade.isin(passing), F.lit(False)) if passing else F.lit(False)
    buy_ok = F.coalesce(rules.buy_amount.test(b), F.lit(False))
    sale_ok = F.coalesce(rules.sale_amount.test(s), F.lit(False))
    ratio_ok = F.coalesce(rules.ratio.test(ratio), F.lit(False))
    approved = grade_ok & buy_ok & sale_ok & ratio_ok
    decision = F.when(approved, F.lit(0)).otherwise(F.lit(1))
    reason = (F.when(~grade_ok, "grade").when(~buy_ok, "buy").when(~sale_ok, "sale")
               .when(~ratio_ok, "ratio"))
    opening = {check: F.lit(text) for check, text in REMARK_OPENINGS.items()}
    remark = (
        F.when(~grade_ok, F.concat(opening["grade"], F.lit(": "), F.coalesce(grade, F.lit("-"))))
         .when(~buy_ok, F.concat(opening["buy"], F.lit(": "), _num_text(b), F.lit(f" ({rules.buy_amount.text})")))
         .when(~sale_ok, F.concat(opening["sale"], F.lit(": "), _num_text(s), F.lit(f" ({rules.sale_amount.text})")))
         .when(~ratio_ok, F.concat(opening["ratio"], F.lit(": "), _num_text(b), F.lit(" / "), _num_text(s),
                                   F.lit(f" ({rules.ratio.text})"))))
    limit = round_even(F.least(b * F.lit(float(rules.buy_multiple)), s * F.lit(float(rules.sale_multiple)),
                               to_double(ceiling)), 4)
    limit = F.when(approved, limit).otherwise(F.lit(0.0))
    return [decision.alias("decision"), reason.alias("reason"), limit.alias("credit_limit"),
            remark.alias("remark")]
