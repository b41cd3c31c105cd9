"""Daily finished lines and amount, kept current as the clean line table grows.

The view reads the clean line table as a stream.  Every line enters that table once
(see `creditlens.streaming.ingest`), so the view needs no de-duplication of its own.
Its state is one row per order day, bounded by the calendar however many lines
arrive, and it keeps every day open: a line loaded months late updates its own day.
Each trigger writes the whole, small result table (complete mode) as a new snapshot,
so a replayed trigger rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.operators.indicators import FINISHED


def daily_finished(lines: DataFrame) -> DataFrame:
    """Per order day: finished lines and the sum of their payments (batch or stream)."""
    fin = lines.where((F.col("order_status") == FINISHED) & F.col("order_time").isNotNull())
    return fin.groupBy(F.to_date("order_time").alias("day")).agg(
        F.count("*").alias("lines"), F.sum("pay_amt").cast("double").alias("amount"))


def start_daily_finished(spark: SparkSession, clean_table: str, schema, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the daily view over the clean line table, replacing `out` on every trigger."""
    lines = spark.readStream.schema(schema).parquet(clean_table)
    writer = (daily_finished(lines).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _batch_id: df.write.mode("overwrite").parquet(out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
