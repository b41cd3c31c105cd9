"""Reshaping: conform raw extracts, parse time columns, calendar keys, pivots, display formats.

These are the small table-shaping steps that sit between ingestion and the reports:
raw extracts arrive with their own column names and text types, time columns are
recognised by name, reports want several aggregates per pivoted value, and
presentation copies show shares as percentages and money in units of ten thousand
(万) or a hundred million (亿).  All of it is column expressions on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.dates import TIMESTAMP_FORMATS, month_key, parse_timestamps

# Lower-case column-name fragments that mark a time column in raw extracts.
TIME_NAME_PATTERN = r"time|date|ddl"

# Money display units: ten thousand (万) and a hundred million (亿).
WAN = 10_000
YI = 100_000_000


def conform(raw: DataFrame, mapping: dict[str, str], schema: T.StructType) -> DataFrame:
    """Select and rename raw columns into `schema` (target name -> raw name in `mapping`).

    Values are cast with try_cast, so text that does not fit the type becomes null
    instead of failing the job; target columns without a raw source are null.
    """
    cols = []
    for field in schema.fields:
        source = mapping.get(field.name, field.name)
        if source in raw.columns:
            c = F.col(source)
            cols.append((c if isinstance(field.dataType, T.StringType) else c.try_cast(field.dataType))
                        .alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def parse_time_columns(df: DataFrame, name_pattern: str = TIME_NAME_PATTERN,
                       formats=TIMESTAMP_FORMATS) -> DataFrame:
    """Parse every text column whose lower-cased name matches `name_pattern` as a timestamp.

    Each value takes the first layout that matches it whole, else null; other
    columns pass through unchanged.
    """
    rx = re.compile(name_pattern)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[parse_timestamps(c, formats).alias(c) if c in text and rx.search(c.lower()) else F.col(c)
                       for c in df.columns])


def calendar_keys(ts, prefix: str = "") -> list[Column]:
    """Year, ISO week number, month, date and yyyy-MM month key of a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return [F.year(t).alias(f"{prefix}year"), F.weekofyear(t).alias(f"{prefix}week"),
            F.month(t).alias(f"{prefix}month"), F.to_date(t).alias(f"{prefix}date"),
            month_key(t).alias(f"{prefix}month_key")]


def pivot_measures(df: DataFrame, rows: list[str], pivot_col: Column | str, values: list[str],
                   measures: dict[str, Callable[[], Column]], fill: dict[str, object] | None = None) -> DataFrame:
    """Cross-tab with its own aggregate per measure: one column `<value>_<measure>` per pair.

    `values` are the pivoted values, listed so that Spark needs no extra pass to find
    them and the output schema is fixed; rows whose pivot value is not listed are left
    out.  `fill` gives the value of a measure in an empty cell (for example 0 for counts).
    """
    p = F.col(pivot_col) if isinstance(pivot_col, str) else pivot_col
    keyed = df.select(*rows, p.alias("_pivot"), *[c for c in df.columns if c not in rows])
    wide = keyed.groupBy(*rows).pivot("_pivot", values).agg(*[f().alias(name) for name, f in measures.items()])
    fill = fill or {}
    out = [F.col(r) for r in rows]
    for v in values:
        for name in measures:
            c = F.col(f"`{v}_{name}`") if len(measures) > 1 else F.col(f"`{v}`")
            if name in fill:
                c = F.coalesce(c, F.lit(fill[name]))
            out.append(c.alias(f"{v}_{name}"))
    return wide.select(*out)


def percent_text(share, digits: int = 3) -> Column:
    """A share as percentage text with `digits` decimals, such as '12.345%'."""
    s = F.col(share) if isinstance(share, str) else share
    return F.when(s.isNotNull(), F.concat(F.format_number(s * F.lit(100.0), digits), F.lit("%")))


def in_units(amount, unit: int, digits: int = 2) -> Column:
    """Money in display units (万 or 亿), rounded half-up to `digits` decimals."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.round(a.cast("decimal(38,6)") / F.lit(unit), digits).cast("double")


def running_total(df: DataFrame, keys: list[str], order: list[str], col: str, out: str) -> DataFrame:
    """Cumulative sum of `col` in `order`, per key.

    Without keys the window has one partition, so use that only on aggregated tables
    whose size is bounded (months, bins), never on fact rows.
    """
    w = Window.orderBy(*order) if not keys else Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.sum(col).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def sort_rows(df: DataFrame, spec: list[tuple[str, bool]]) -> DataFrame:
    """Sort by (column, descending) pairs with nulls last in either direction."""
    return df.orderBy(*[F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in spec])


def long_form(reports: dict[str, DataFrame], keys: tuple[str, ...] = ()) -> DataFrame:
    """All values of several reports in one table: report, key, measure, value.

    A row is named by `key`, a JSON object of its texts, dates, flags and the numeric columns
    listed in `keys`; every other numeric column gives one row with its value.  Null values
    stay, so each report can be put together again.
    """
    parts = []
    for name, table in reports.items():
        numeric = [f.name for f in table.schema if isinstance(f.dataType, T.NumericType) and f.name not in keys]
        named = [c for c in table.columns if c not in numeric]
        key = F.to_json(F.struct(*named), {"ignoreNullFields": "false"}) if named else F.lit("{}")
        values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numeric])
        parts.append(table.select(F.lit(name).alias("report"), key.alias("key"), F.inline(values)))
    return reduce(DataFrame.unionByName, parts)
