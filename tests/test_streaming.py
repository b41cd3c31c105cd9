"""Streams: restarts resume without loss or repeats, replays write nothing twice, late lines land."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from creditlens.plans.ingest import TRADE_LINE_COLUMNS
from creditlens.streaming.daily import daily_finished, start_daily_finished
from creditlens.streaming.ingest import append_new_lines, start_trade_ingest, without_held

SCHEMA = ("order_id long, line_no int, company_id long, buyer_name string, seller_id long, product_id long, "
          "product_name string, category string, unit_price decimal(18,2), order_num double, send_num double, "
          "receive_num double, order_time timestamp_ntz, send_time timestamp_ntz, receive_time timestamp_ntz, "
          "discount_amt decimal(18,2), coupon_amt decimal(18,2), pay_amt decimal(18,2), order_status string, "
          "load_time timestamp_ntz")


def _line(order, day, status="已完成", pay=10, loaded=None):
    t = dt.datetime.fromisoformat(day) if day else None
    load = dt.datetime.fromisoformat(loaded or day or "2019-07-01")
    return (order, 1, 7, "shop", 9, 3, "p", "c", Decimal(1), 1.0, 1.0, 1.0, t, t, t,
            Decimal(0), Decimal(0), Decimal(pay), status, load)


WAVES = [
    [_line(1, "2019-01-05"), _line(2, "2019-01-05", pay=5), _line(2, "2019-01-05", pay=5), _line(3, None)],
    [_line(2, "2019-01-05", pay=5), _line(4, "2019-02-01", status="已取消"), _line(5, "2019-02-01")],
    # Lines loaded half a year late, one of them a copy of an early line.
    [_line(6, "2019-01-05", pay=7, loaded="2019-07-20"), _line(1, "2019-01-05"), _line(3, None)],
]


def _counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    landing, table, quarantine = (str(tmp_path / n) for n in ("landing", "clean", "quarantine"))
    all_rows = []
    for i, wave in enumerate(WAVES):
        all_rows += wave
        spark.createDataFrame(wave, SCHEMA).write.parquet(f"{landing}/wave={i}")
        start_trade_ingest(spark, landing, spark.createDataFrame([], SCHEMA).schema, table, quarantine,
                           str(tmp_path / "ckpt"), files_per_batch=2).awaitTermination()
        start_daily_finished(spark, table, spark.createDataFrame([], SCHEMA).schema, str(tmp_path / "daily"),
                             str(tmp_path / "ckpt-daily")).awaitTermination()
    everything = spark.createDataFrame(all_rows, SCHEMA).distinct()
    want = everything.where(F.col("order_time").isNotNull())
    got = spark.read.parquet(table).select(*TRADE_LINE_COLUMNS)
    assert _counter(got) == _counter(want)
    assert spark.read.parquet(quarantine).count() == 1
    daily = {r["day"]: (r["lines"], r["amount"]) for r in spark.read.parquet(str(tmp_path / "daily")).collect()}
    assert daily == {dt.date(2019, 1, 5): (3, 22.0), dt.date(2019, 2, 1): (1, 10.0)}
    assert daily == {r["day"]: (r["lines"], r["amount"]) for r in daily_finished(want).collect()}


def test_replayed_batch_writes_nothing_twice(spark, tmp_path):
    table, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    batch = spark.createDataFrame(WAVES[0], SCHEMA)
    append_new_lines(batch, table, quarantine)
    first = _counter(spark.read.parquet(table).select(*TRADE_LINE_COLUMNS))
    append_new_lines(batch, table, quarantine)
    assert _counter(spark.read.parquet(table).select(*TRADE_LINE_COLUMNS)) == first
    assert spark.read.parquet(quarantine).count() == 1


def test_a_batch_moves_its_lines_once(spark, tmp_path, monkeypatch):
    """No copy of a batch is kept on the disks, and lines that are stored, repeated or without a number are told apart."""
    def keep(*_):
        raise AssertionError("a batch was kept")

    monkeypatch.setattr(type(spark.range(1)), "persist", keep)
    table, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    unnumbered = (None, *_line(1, "2019-01-09")[1:])
    for wave in ([_line(1, "2019-01-05"), unnumbered], [_line(1, "2019-01-05", pay=3), _line(2, "2019-01-05"), _line(2, "2019-01-05"), (None, *_line(1, "2019-01-08")[1:])]):
        append_new_lines(spark.createDataFrame(wave, SCHEMA), table, quarantine)
    got = sorted((r[0] or 0, int(r[1]), r[2].day) for r in spark.read.parquet(table).select("order_id", "pay_amt", "order_time").collect())
    assert got == [(0, 10, 8), (0, 10, 9), (1, 10, 5), (2, 10, 5)]


def test_lines_are_told_apart_without_reading_the_table_again(spark, tmp_path):
    """What is moved and written comes from the batch and a short list of known lines, not from the table."""
    table = str(tmp_path / "clean")
    lines = spark.createDataFrame([_line(n, f"2019-0{n}-05") for n in range(1, 7)], SCHEMA).withColumn(
        "order_month", F.date_format("order_time", "yyyy-MM"))
    lines.where("order_id < 4").write.partitionBy("order_month").parquet(table)
    new = without_held(lines, spark.read.parquet(table))
    assert not [f for f in new.inputFiles() if table in f]
    assert sorted(r["order_id"] for r in new.collect()) == [4, 5, 6]
