"""Report building blocks: totals, bins, shares, cross-tabs, quantiles and profiles.

Reports are long-form first.  Totals are recomputed from the rows (distinct counts
are never summed); bins are a CASE expression against
a fixed edge list and a small bin dimension, so empty bins show up with zeros.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.bins import assign_bin, bin_pairs
from creditlens.session import materialize

TOTAL_LABEL = "合计"  # "total" row label of the reports


def summary_with_total(df: DataFrame, key: Column | str, aggs: list[Column], key_name: str = "month",
                       total_label: str | None = TOTAL_LABEL) -> DataFrame:
    """Groups of `key` plus one total row recomputed from all rows.

    With a label, the total row's key is that text; without one it is null.  Rows
    whose key is null form their own group.  The total row is a global aggregate, so
    it is present (with zero counts) even when there are no rows at all.
    """
    k = F.col(key) if isinstance(key, str) else key
    keyed = df.select(k.alias(key_name), *[c for c in df.columns if c != key_name])
    groups = keyed.groupBy(key_name).agg(*aggs)
    label = (F.lit(total_label) if total_label is not None else F.lit(None)).cast(groups.schema[key_name].dataType)
    total = keyed.agg(*aggs).select(label.alias(key_name), *[c for c in groups.columns if c != key_name])
    return groups.unionByName(total)


def bins_frame(spark, edge_list: list, as_int: bool = False, group_col: str | None = None,
               group_values: list | None = None) -> DataFrame:
    """Bin dimension (group?, bin_lo, bin_hi): a fixed, small table built from the edge list."""
    pairs = bin_pairs(edge_list)
    t = "int" if as_int else "double"
    if group_col:
        rows = [(g, lo, hi) for g in group_values for lo, hi in pairs]
        frame = spark.createDataFrame(rows, f"{group_col} string, bin_lo double, bin_hi double")
    else:
        frame = spark.createDataFrame(pairs, "bin_lo double, bin_hi double")
    return frame.select(*([group_col] if group_col else []), F.col("bin_lo").cast(t), F.col("bin_hi").cast(t))


def binned_distribution(df: DataFrame, value: Column | str, edge_list: list, closed: str,
                        aggs: list[Column], as_int: bool = False, group_col: str | None = None,
                        group_values: list | None = None) -> DataFrame:
    """Aggregate rows by bin of `value`; out-of-range values are dropped, empty bins kept at 0.

    With `group_col`, bins are formed per group value (every listed group gets every bin).
    Output: group?, bin_lo, bin_hi, then one column per aggregate (nulls -> 0).
    """
    spark = df.sparkSession
    gcols = [group_col] if group_col else []
    # Out-of-range values form a null bin group, which the join from the bin dimension
    # below leaves out.  Filtering them here instead would let the optimizer copy the
    # whole bin expression (and everything it reads) into a pushed-down filter.
    binned = df.withColumn("_bin", assign_bin(value, edge_list, closed))
    agg = binned.groupBy(*gcols, "_bin").agg(*aggs)
    names = [c for c in agg.columns if c not in (*gcols, "_bin")]
    # The bin dimension has one row per edge pair (and group value): small and fixed.
    frame = F.broadcast(bins_frame(spark, edge_list, as_int, group_col, group_values))
    cond = [frame["bin_lo"].cast("double") == agg["_bin"]] + [frame[g] == agg[g] for g in gcols]
    joined = frame.join(agg, cond, "left")
    return joined.select(*[frame[g] for g in gcols], frame["bin_lo"], frame["bin_hi"],
                         *[F.coalesce(agg[n], F.lit(0)).alias(n) for n in names])


def with_scalars(df: DataFrame, one_row: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Append the columns of a frame of at most one row (a global aggregate) to every row of df.

    Each column is a scalar subquery; Spark merges those over the same frame into one
    evaluation and inlines the values, so df is neither joined nor shuffled.  An empty
    frame gives nulls.  Meant for a few columns: each one adds a subquery to the plan.
    """
    names = list(names or one_row.columns)
    return df.select("*", *[one_row.select(n).scalar().alias(n) for n in names])


def with_shares(df: DataFrame, col: str, share: str = "share", cumulative: str | None = None,
                order: list[str] | None = None) -> DataFrame:
    """share = col / total of col; cumulative share in `order` (on aggregated, small tables)."""
    total = df.agg(F.sum(col).alias("_total"))
    out = with_scalars(df, total).withColumn(share, F.try_divide(F.col(col).cast("double"), F.col("_total")))
    if cumulative:
        w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn(cumulative, F.sum(share).over(w))
    return out.drop("_total")


def distinct_count_with_null(col: str) -> Column:
    """Distinct values, counting a missing value as one more value."""
    return F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))


def crosstab_with_margins(df: DataFrame, rows: str, cols: str, agg: Column, name: str) -> DataFrame:
    """Long-form cross-tab of non-null (rows, cols) pairs with row, column and grand totals.

    Margins have a null in the totalled dimension; every margin equals the sum of its cells.
    """
    clean = df.where(F.col(rows).isNotNull() & F.col(cols).isNotNull())
    return clean.cube(rows, cols).agg(agg.alias(name))


def group_summary(df: DataFrame, keys: list[str], measures: list[Column] | None = None) -> DataFrame:
    """Aggregates per group: by default the mean of every numeric column, named after it."""
    if measures is None:
        numeric = [f.name for f in df.schema.fields
                   if f.name not in keys and isinstance(f.dataType, T.NumericType)]
        measures = [F.avg(F.col(c).cast("double")).alias(c) for c in numeric]
    return df.groupBy(*keys).agg(*measures)


def missing_rates(df: DataFrame) -> DataFrame:
    """Share of nulls per column over all rows, listing only columns that have some."""
    cols = df.columns
    agg = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in cols])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_rate")) for c in cols])
    return agg.select(F.inline(rows)).where(F.col("missing_rate") > 0)


def value_counts(df: DataFrame, col: str, name: str = "lines") -> DataFrame:
    """Frequency of each non-null value, most frequent first."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias(name)).orderBy(
        F.col(name).desc(), F.col(col))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every extra copy of a repeated row: a row seen k times appears k - 1 times."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    return counted.select(*cols, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy")).drop("_copy")


def key_violations(df: DataFrame, keys: list[str], name: str = "copies") -> DataFrame:
    """Key values that have a null part or occur in more than one row, with their row counts."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counted = df.groupBy(*keys).agg(F.count("*").alias(name))
    return counted.where(any_null | (F.col(name) > 1))


def grouped_exact_quantiles(df: DataFrame, key: str, value: str, probs: list[float],
                            ranges: int | None = None) -> DataFrame:
    """Exact quantiles of `value` per `key`, interpolating linearly between order statistics.

    Position q x (n - 1), 0-based, as in pandas.  Values are first reduced to
    (key, value, count) triples; each key's distinct values are cut into value ranges at
    approximate quantiles taken in the same distributed aggregate, and cumulative counts are
    built per (key, range) plus a per-range offset, so no task ever holds a whole key.
    Returns `key` and columns q0, q1, ... for each key with a non-null value.
    """
    return quantiles_from_counts(value_counts_by_key(df, key, value), key, probs, ranges)


def value_counts_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, _v, _c): each non-null value of `value` (as double) per key with its row count."""
    return (df.select(key, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
              .groupBy(key, "_v").agg(F.count("*").alias("_c")))


def quantiles_from_counts(counts: DataFrame, key: str, probs: list[float],
                          ranges: int | None = None) -> DataFrame:
    """Exact interpolated quantiles per key from (key, _v, _c) value counts."""
    n_ranges = ranges or max(1, int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions") or 8))
    if n_ranges > 1:
        # One row of range cuts per key; the range of a value is the number of cuts at or below it.
        cuts = counts.groupBy(key).agg(F.array_distinct(F.percentile_approx(
            "_v", [i / n_ranges for i in range(1, n_ranges)], 1000)).alias("_cuts"))
        ranged = counts.join(cuts, key).withColumn(
            "_r", F.size(F.filter("_cuts", lambda c: c <= F.col("_v")))).drop("_cuts")
    else:
        ranged = counts.withColumn("_r", F.lit(0))
    w = Window.partitionBy(key, "_r").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_cum", F.sum("_c").over(w))
    # One row per (key, range): offsets of each range and the key's total count.
    by_key = Window.partitionBy(key)
    offs = (ranged.groupBy(key, "_r").agg(F.sum("_c").alias("_rc"))
                  .withColumn("_off", F.coalesce(F.sum("_rc").over(
                      by_key.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  .withColumn("_n", F.sum("_rc").over(by_key))
                  .drop("_rc"))
    placed = local.join(offs, [key, "_r"]).select(
        key, "_v", (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_first"),
        (F.col("_off") + F.col("_cum") - 1).alias("_last"), "_n")
    picks = []
    for i, q in enumerate(probs):
        pos = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        picks += [F.min(F.when((F.col("_first") <= lo) & (lo <= F.col("_last")), F.col("_v"))).alias(f"_lo{i}"),
                  F.min(F.when((F.col("_first") <= hi) & (hi <= F.col("_last")), F.col("_v"))).alias(f"_hi{i}"),
                  F.max(pos - lo).alias(f"_f{i}")]
    got = placed.groupBy(key).agg(*picks)
    return got.select(key, *[(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_f{i}"))
                             .alias(f"q{i}") for i in range(len(probs))])


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75 (interpolated) and max per column.

    The columns are unpivoted once and reduced to (column, value, count) triples, which are
    saved to the shared checkpoint folder; every statistic of every column is then derived
    from that table, so the source is scanned once whatever the number of columns.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value")
    counts = materialize(value_counts_by_key(long, "column_name", "value"), "value-counts")
    first = counts.groupBy("column_name").agg(
        F.sum("_c").alias("count"), (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("mean"),
        F.min("_v").alias("min"), F.max("_v").alias("max"))
    # Sample deviation from squared distances to the mean: one row per column joins back.
    spread = counts.join(first.select("column_name", "mean"), "column_name").groupBy("column_name").agg(
        F.sum(F.col("_c") * (F.col("_v") - F.col("mean")) * (F.col("_v") - F.col("mean"))).alias("_ss"))
    basic = first.join(spread, "column_name").withColumn(
        "std", F.sqrt(F.try_divide(F.col("_ss"), F.col("count") - 1)))
    q = quantiles_from_counts(counts, "column_name", [0.25, 0.5, 0.75])
    # Every requested column keeps its row, also over an empty table.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(basic, "column_name", "left").join(q, "column_name", "left").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).alias("count"), "mean", "std", "min",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max")


def top_k(df: DataFrame, by: list[Column], k: int) -> DataFrame:
    """The first k rows in `by` order (a top-k report)."""
    return df.orderBy(*by).limit(k)
