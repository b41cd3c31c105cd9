"""Continuous ingestion of order lines as they land, exactly once, late rows included.

The source is a folder that receives order-line Parquet files as the warehouse
loads them.  Each micro-batch is de-duplicated, split into lines with and without an
order time, and appended to the clean line table (partitioned by order month) or the
quarantine table.  A line is appended only if its key is not yet in the table:
its keys are compared with those of the month partitions that it touches, and the lines
themselves move once, to the task that writes them.  That makes every batch idempotent: when a batch is
replayed after a failure (its files were written but the stream's commit was not),
the rows it already wrote are found and skipped.  No watermark is used, so a line
loaded however late still lands, and no de-duplication state grows in the stream.

The stream's progress lives in its checkpoint folder; restarting with the same
folder resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.plans.ingest import MONTH_PARTITION, TRADE_LINE_COLUMNS
from creditlens.session import materialize

KEY = ("order_id", "line_no")


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # the table does not exist before the first batch
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def without_held(lines: DataFrame, held: DataFrame) -> DataFrame:
    """The lines whose keys the clean table `held` does not have in their months.

    Only keys are compared.  Those found in both are saved first: they are few, unless a batch is
    replayed, so that the lines themselves are not moved to be told apart.
    """
    line = [MONTH_PARTITION, *KEY]
    months = F.broadcast(lines.select(MONTH_PARTITION).distinct())
    keys = held.join(months, MONTH_PARTITION, "left_semi").select(*line)
    return lines.join(materialize(keys.join(lines.select(*line), line, "left_semi"), "held-lines"), line, "left_anti")


def append_new_lines(batch: DataFrame, table: str, quarantine: str) -> None:
    """Append the batch's lines that the clean table (or quarantine) does not hold yet."""
    spark = batch.sparkSession
    rows = batch.select(*TRADE_LINE_COLUMNS)
    clean = rows.where(F.col("order_time").isNotNull()).withColumn(
        MONTH_PARTITION, F.date_format("order_time", "yyyy-MM"))
    held = _existing(spark, table)
    if held is not None:
        clean = without_held(clean, held)
    # Contiguous (month, order) ranges per task: a few files per month, not one per task and month.
    line = [MONTH_PARTITION, *KEY]
    copies = Window.partitionBy(*line, *[c for c in clean.columns if c not in line]).orderBy("order_id")
    clean = (clean.repartitionByRange(MONTH_PARTITION, "order_id").withColumn("_copy", F.row_number().over(copies))
             .where("_copy = 1"))
    clean.drop("_copy").write.mode("append").partitionBy(MONTH_PARTITION).parquet(table)

    undated = rows.where(F.col("order_time").isNull()).distinct()
    held_q = _existing(spark, quarantine)
    if held_q is not None:
        undated = undated.join(held_q.select(*KEY), list(KEY), "left_anti")
    undated.write.mode("append").parquet(quarantine)


def start_trade_ingest(spark: SparkSession, source_dir: str, schema, table: str, quarantine: str,
                       checkpoint: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the ingestion stream from `source_dir` into `table` and `quarantine`.

    With `available_now`, the stream processes what has landed and stops (a scheduled
    catch-up run); otherwise it keeps running.  `files_per_batch` bounds a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    lines = reader.parquet(source_dir)
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _batch_id: append_new_lines(df, table, quarantine)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
