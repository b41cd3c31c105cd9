"""Stored calibrations: the indicators of a population and their bounds, as of a day.

Scores of different runs are comparable only against the same bounds, so a calibration is stored
once and read by every later run.  A calibration is written to a folder of its own; only when all of
it is there does a row in the `published` table name it.  A run that dies halfway thus leaves
nothing that a reader would find, and a day calibrated again replaces the earlier calibration of that day.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.literals import as_date, date_lit
from creditlens.operators.scorecard import indicator_bounds


@dataclass(frozen=True)
class Calibration:
    """Indicators per company, and max, min and avg per indicator (index_name)."""

    as_of: dt.date
    indicators: DataFrame
    bounds: DataFrame


def _published(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{folder.rstrip('/')}/published")
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def publish_calibration(indicators: DataFrame, folder: str, as_of: dt.date, names) -> Calibration:
    """Store the indicators and the bounds of `names`, then publish them as the calibration of `as_of`."""
    spark, base, version = indicators.sparkSession, folder.rstrip("/"), uuid.uuid4().hex
    indicators.write.parquet(f"{base}/{version}/indicators")
    saved = spark.read.parquet(f"{base}/{version}/indicators")
    indicator_bounds(saved, list(names)).coalesce(1).write.parquet(f"{base}/{version}/bounds")
    before = _published(spark, folder)
    number = 1 + ((before.agg(F.max("number")).first()[0] or 0) if before is not None else 0)
    (spark.createDataFrame([(as_date(as_of), number, version)], "as_of date, number long, version string")
     .coalesce(1).write.mode("append").parquet(f"{base}/published"))
    return read_calibration(spark, folder, as_of)


def read_calibration(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> Calibration:
    """The latest published calibration, or the latest of a day up to `as_of`."""
    published = _published(spark, folder)
    if published is not None and as_of is not None:
        published = published.where(F.col("as_of") <= date_lit(as_of))
    last = published.orderBy(F.desc("as_of"), F.desc("number")).first() if published is not None else None
    if last is None:
        raise LookupError(f"no calibration published in {folder}" + (f" up to {as_of}" if as_of else ""))
    base = f"{folder.rstrip('/')}/{last['version']}"
    return Calibration(last["as_of"], spark.read.parquet(f"{base}/indicators"), spark.read.parquet(f"{base}/bounds"))
