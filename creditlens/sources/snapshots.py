"""Snapshots whose rows are replaced by key, part by part.

A snapshot is a Parquet table divided by the hash of its key.  Replacing some rows reads and writes
only the parts that their keys fall into, however large the rest is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = 64


def _part(key: list[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int").alias("part")


def _write(rows: DataFrame, path: str, key: list[str], parts: int) -> None:
    (rows.withColumn("part", _part(key, parts)).repartition("part")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path))


def write_snapshot(rows: DataFrame, path: str, key: list[str], parts: int = PARTS) -> DataFrame:
    """Write `rows` as a new snapshot and read it back."""
    _write(rows, path, key, parts)
    return read_snapshot(rows.sparkSession, path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("part")


def replace_rows(path: str, fresh: DataFrame, key: list[str], parts: int = PARTS) -> DataFrame:
    """Replace the snapshot's rows that share a key with `fresh` by those of `fresh`.

    All touched parts are exchanged together when the job ends.  `parts` is that of the snapshot.
    A null in the key never equals another, so such rows are only added.
    """
    spark = fresh.sparkSession
    touched = [r[0] for r in fresh.select(_part(key, parts)).distinct().collect()]
    held = spark.read.parquet(path).where(F.col("part").isin(*touched)).drop("part")
    _write(held.join(fresh.select(*key).distinct(), key, "left_anti").unionByName(fresh), path, key, parts)
    return read_snapshot(spark, path)
