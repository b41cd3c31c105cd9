"""Spark session defaults and the shared checkpoint location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: zone-less times are compared as written, and
# adaptive execution re-plans joins and partition counts from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "creditlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and job outputs, as named by the cluster.

    Jobs never invent a machine-local folder: on a cluster every executor must be able
    to read what another wrote, so the location comes from the session:
    `spark.checkpoint.dir`, else the context's checkpoint folder, else a folder under the
    session's warehouse directory (`spark.sql.warehouse.dir`), which is shared storage
    wherever tables are kept.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = f"{warehouse.rstrip('/')}/_creditlens_work"
    return path


def materialize(df: DataFrame, name: str = "saved") -> DataFrame:
    """Write `df` once as Parquet under the shared checkpoint folder and read it back.

    Used where one expensive intermediate (such as the per-company indicator table)
    feeds several branches of a plan, which would otherwise each recompute it.  The
    written table is on shared storage, so it also cuts the lineage an executor loss
    would have to replay, and later stages read only the columns they use.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
