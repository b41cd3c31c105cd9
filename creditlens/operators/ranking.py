"""Global dense rank without funnelling every row through one task.

`dense_rank()` over an unpartitioned window moves the whole table to a single
partition.  Scores carry a fixed number of decimals, so the distinct values that
share an integer part are at most 10^digits (10,000 for 4-dp scores).  Each integer
part is one window partition that numbers its own distinct values in parallel; a
per-part offset (one row per integer part, so a table bounded by the score range)
turns local numbers into global ranks.  Only distinct values are ranked; rows find
their rank by an equi-join on the value, which adaptive execution broadcasts when the
rank table is small.  Nothing is computed until the result is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_desc(df: DataFrame, value: str, out: str = "rank", digits: int = 4) -> DataFrame:
    """Add `out` = 1 + number of distinct non-null values greater than this row's value.

    `digits` is the number of decimals the values are rounded to; it bounds the
    size of each sort partition (10^digits values per integer part).
    """
    v = F.col(value).cast("double")
    distinct = (df.select(v.alias("_v")).where(F.col("_v").isNotNull()).distinct()
                  .withColumn("_part", F.floor("_v")))
    local = distinct.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(F.col("_v").desc())))
    sizes = distinct.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per integer part: the window below sorts a table bounded by the value range.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy(F.col("_part").desc())
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    ranks = local.join(offsets, "_part").select(
        F.col("_v"), (F.col("_offset") + F.col("_local")).cast("long").alias(out))
    return df.join(ranks, v == ranks["_v"], "left").drop("_v")
