"""Exact distinct counts over every span of months, from one pass over the rows.

Distinct counts of months do not add up, since an id may occur in several.  But within a span each id
has one first month, the one whose previous month of activity lies before the span.  So ids are
counted once by (month, previous active month), a table that grows with the calendar alone, and
the count of any span is a sum over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_number(time) -> F.Column:
    return F.year(time) * 12 + F.month(time) - 1


def month_text(number: str) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(F.col(number) / 12), F.col(number) % 12 + 1)


def first_months(rows: DataFrame, time: str, ids: dict[str, str]) -> DataFrame:
    """How many ids of each kind (name -> column) are active in a month after an earlier active one.

    Returns kind, month, before (0 if there is none) and n.  Rows without a time, and null ids, do not
    count.  Stored, the table answers for any span without another look at the rows.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id")) for kind, column in ids.items()]))
    active = (rows.where(F.col(time).isNotNull()).select(month_number(F.col(time)).alias("month"), pairs).where("id is not null")
              .groupBy("kind", "id").agg(F.array_sort(F.collect_set("month")).alias("months")))
    steps = F.inline(F.transform("months", lambda m, i: F.struct(
        m.alias("month"), F.when(i > 0, F.col("months")[i - 1]).otherwise(0).alias("before"))))
    return active.select("kind", steps).groupBy("kind", "month", "before").agg(F.count("*").alias("n"))


def distinct_by_span(rows: DataFrame, time: str, ids: dict[str, str]) -> DataFrame:
    """Distinct ids of each kind in every span of consecutive months, from the first to the last of `rows`.

    Returns first_month, last_month (yyyy-MM, both included) and one column per kind; a span without
    rows has 0.
    """
    month = month_number(F.col(time))
    low, high = rows.agg(F.min(month), F.max(month)).first()
    spark = rows.sparkSession
    if low is None:
        return spark.createDataFrame([], "first_month string, last_month string, " + ", ".join(f"{k} long" for k in ids))
    # An id counts in the spans that begin after its month before, and hold this one.
    counted = (first_months(rows, time, ids)
               .select("kind", "n", "month", F.explode(F.sequence(F.greatest(F.col("before") + 1, F.lit(low)), "month")).alias("first"))
               .select("kind", "n", "first", F.explode(F.sequence("month", F.lit(high))).alias("last"))
               .groupBy("first", "last").agg(*[F.sum(F.when(F.col("kind") == kind, F.col("n"))).alias(kind) for kind in ids]))
    spans = (spark.range(low, high + 1).select(F.col("id").cast("int").alias("first"))
             .withColumn("last", F.explode(F.sequence("first", F.lit(high)))))
    return spans.join(counted, ["first", "last"], "left").select(
        month_text("first").alias("first_month"), month_text("last").alias("last_month"),
        *[F.coalesce(kind, F.lit(0)).alias(kind) for kind in ids])
