"""Statistics of the gaps between consecutive events, without sending a whole key to one task.

A plain `lag` over `Window.partitionBy(key)` puts every event of a key into one
task; a platform seller holding a tenth of all orders would then sort on a single
core.  Instead each key's timeline is cut into (key, time bucket) partitions:

1. one shuffle on (key, bucket); a window takes the gap to the previous event and an
   aggregate in the same partitioning reduces each bucket to one row: number of gaps,
   their sum and sum of squares (whole numbers of a unit), min, max, first and last time;
2. a second, small shuffle of those bucket rows on the key; a window over a key's
   buckets adds the gap between a bucket's first event and the previous bucket's last,
   and an aggregate merges the sums into count, mean, sample deviation, max and min.

The events are read once and no stage holds more than one bucket of raw events.
Repeated events (same key, time and identity columns) can be dropped inside the first
window, so callers need no separate `distinct` shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.dates import MICROS_PER_DAY

# Gaps are whole numbers of a unit (days, 10^-d days, or microseconds): their sums are
# exact longs, and their squares are summed as doubles, which stay exact up to 2^53.
UNITS = "bigint"


def _gap_units(prev: Column, cur: Column, kind: str, digits: int | None) -> tuple[Column, float]:
    """(gap as an integer number of units, units per day)."""
    if kind == "date":
        return F.datediff(cur, prev).cast(UNITS), 1.0
    micros = F.timestamp_diff("MICROSECOND", prev, cur)
    if digits is None:
        return micros.cast(UNITS), MICROS_PER_DAY
    scale = float(10 ** digits)
    return F.rint(micros / F.lit(MICROS_PER_DAY) * F.lit(scale)).cast(UNITS), scale


def square(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double") * c.cast("double")


def linked_buckets(events: DataFrame, keys: list[str], ts: str, bucket: Column, kind: str = "timestamp",
                   gap_digits: int | None = None, distinct_by: list[str] | None = None) -> DataFrame:
    """One row per key and time bucket `_b`, an expression over the event time `_t`.

    `_n`, `_s1`, `_s2`, `_mx` and `_mn` are the number, sum, sum of squares, largest and smallest of
    the gaps inside the bucket, in units; `_a` is the gap to the bucket `_before` it, if any.
    """
    t = F.col("_t")
    ids = list(distinct_by or [])

    def gap(prev: Column, cur: Column) -> Column:
        return _gap_units(prev, cur, kind, gap_digits)[0]

    ev = events.select(*keys, *ids, F.col(ts).alias("_t")).where(t.isNotNull()).withColumn("_b", bucket)
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t", *ids)
    x = ev.withColumn("_prev", F.lag("_t").over(in_bucket))
    if ids:
        # A repeat sorts right after its original: same time and same identity.
        same = reduce(lambda a, b: a & b, [F.lag(c).over(in_bucket).eqNullSafe(F.col(c)) for c in ids])
        x = (x.withColumn("_repeat", F.col("_prev").eqNullSafe(t) & same)
              .where(~F.col("_repeat")).drop("_repeat"))
    x = x.withColumn("_g", gap(F.col("_prev"), t))
    buckets = x.groupBy(*keys, "_b").agg(
        F.count("_g").alias("_n"), F.sum("_g").alias("_s1"), F.sum(square("_g")).alias("_s2"),
        F.max("_g").alias("_mx"), F.min("_g").alias("_mn"),
        F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    # At most one row per key and bucket: this window is bounded by the time span.
    over_key = Window.partitionBy(*keys).orderBy("_b")
    return (buckets.withColumn("_a", gap(F.lag("_last").over(over_key), F.col("_first")))
            .withColumn("_before", F.lag("_b").over(over_key)))


def gap_sums(link: Column) -> list[Column]:
    """Aggregates that merge bucket rows; `link` is the gap to the previous bucket where it counts."""
    zero = F.lit(0)
    return [(F.sum("_n") + F.count(link)).alias("gaps"),
            (F.coalesce(F.sum("_s1"), zero) + F.coalesce(F.sum(link), zero)).alias("_S1"),
            (F.coalesce(F.sum("_s2"), F.lit(0.0)) + F.coalesce(F.sum(square(link)), F.lit(0.0))).alias("_S2"),
            F.greatest(F.max("_mx"), F.max(link)).alias("_max"),
            F.least(F.min("_mn"), F.min(link)).alias("_min")]


def gap_measures(per_day: float) -> list[Column]:
    """Mean, sample deviation, largest and smallest gap in days, from the sums of `gap_sums`."""
    n = F.col("gaps")
    unit = F.lit(per_day)
    # The sums are exact; their combination loses only double rounding of the result.
    s1, s2 = F.col("_S1").cast("double"), F.col("_S2").cast("double")
    var = F.try_divide(s2 - F.try_divide(s1 * s1, n), n - F.lit(1))
    return [(F.try_divide(s1, n) / unit).alias("gap_mean"),
            F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0))) / unit).alias("gap_std"),
            (F.col("_max").cast("double") / unit).alias("gap_max"),
            (F.col("_min").cast("double") / unit).alias("gap_min")]


def gap_statistics(events: DataFrame, keys: list[str], ts: str, kind: str = "timestamp",
                   gap_digits: int | None = None, distinct_by: list[str] | None = None,
                   bucket_unit: str | None = None) -> DataFrame:
    """Per key: number of gaps, mean, sample deviation, max and min gap, in days.

    `kind` is 'timestamp' (fractional days) or 'date' (whole days).  With
    `gap_digits`, each gap is rounded (ties to even) before the statistics.  With
    `distinct_by`, events equal in keys, time and those columns count once.
    `bucket_unit` is the width of a sort partition: an hour for timestamps and a month
    for dates by default.  Keys with a single event have no row.
    """
    t = F.col("_t")
    bucket = F.date_trunc(bucket_unit or "hour", t) if kind == "timestamp" else F.trunc(t, bucket_unit or "month")
    linked = linked_buckets(events, keys, ts, bucket, kind, gap_digits, distinct_by)
    merged = linked.groupBy(*keys).agg(*gap_sums(F.col("_a")))
    return merged.where("gaps > 0").select(*keys, "gaps", *gap_measures(_gap_units(t, t, kind, gap_digits)[1]))
