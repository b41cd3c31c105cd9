"""Readers for the warehouse tables this library works on.

Each table is one Parquet dataset under a root folder; the root is always an
argument.  Only the columns a job selects are read (Parquet column pruning), and
filters on typed columns reach the scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "trade_lines", "credit_applications", "merchants", "credit_grants", "bank_loans",
    "bank_repayments", "finance_requests", "label_docs", "label_tasks", "score_weights",
    "grade_bands", "credit_rules",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored as `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for every table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
