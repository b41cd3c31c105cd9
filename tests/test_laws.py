"""Properties that must hold whatever the data: ranks, gaps, timestamps, ingestion, totals."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditlens.functions.dates import parse_timestamps
from creditlens.operators.gaps import gap_statistics
from creditlens.operators.ranking import dense_rank_desc
from creditlens.operators.tabulate import grouped_exact_quantiles
from creditlens.plans import ingest
from creditlens.sources.tables import read_table


def test_dense_rank_matches_window_rank(spark):
    rng = random.Random(3)
    # Ties, negatives, values above 100 and nulls.
    values = [round(rng.uniform(-20, 130), 4) for _ in range(400)] + [55.0] * 5 + [None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, score double")
    got = {r["id"]: r["rank"] for r in dense_rank_desc(df, "score", "rank").collect()}
    brute = df.where(F.col("score").isNotNull()).withColumn(
        "rank", F.dense_rank().over(Window.orderBy(F.col("score").desc())))
    want = {r["id"]: r["rank"] for r in brute.collect()}
    assert {k: v for k, v in got.items() if v is not None} == want
    assert [got[i] for i in (len(values) - 2, len(values) - 1)] == [None, None]


def _interpolated(values, q):
    xs = sorted(values)
    pos = q * (len(xs) - 1)
    lo, hi = int(pos // 1), -int(-pos // 1)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


@pytest.mark.parametrize("ranges", [1, 2, 7])
def test_grouped_quantiles_match_sorting_each_group(spark, ranges):
    rng = random.Random(11)
    # A hot key with many ties, a key with one value, a key with only nulls, negatives.
    rows = [("hot", float(rng.randrange(0, 40))) for _ in range(2000)]
    rows += [("spread", round(rng.uniform(-50, 50), 3)) for _ in range(137)]
    rows += [("single", 4.5), ("nulls", None), ("nulls", None), ("spread", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r["k"]: [r[f"q{i}"] for i in range(len(probs))]
           for r in grouped_exact_quantiles(df, "k", "v", probs, ranges=ranges).collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k] == pytest.approx([_interpolated(vals, q) for q in probs], rel=1e-12, abs=1e-12)


def test_gap_statistics_match_a_plain_lag(spark):
    rng = random.Random(5)
    base = dt.datetime(2019, 1, 1)
    # One key holds most events, spread over many hours, with repeated times.
    rows = [("hot", base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 40))) for _ in range(3000)]
    rows += [("cold", base + dt.timedelta(days=d)) for d in (0, 3, 3, 10)]
    rows += [("single", base)]
    events = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    got = {r["k"]: r for r in gap_statistics(events, ["k"], "t").collect()}
    w = Window.partitionBy("k").orderBy("t")
    gaps = events.withColumn("g", (F.unix_micros(F.col("t").cast("timestamp"))
                                   - F.unix_micros(F.lag("t").over(w).cast("timestamp"))) / 86400e6)
    want = {r["k"]: r for r in gaps.groupBy("k").agg(F.count("g").alias("n"), F.avg("g").alias("mean"),
                                                      F.max("g").alias("mx")).collect()}
    assert "single" not in got
    for k in ("hot", "cold"):
        assert got[k]["gaps"] == want[k]["n"]
        assert got[k]["gap_mean"] == pytest.approx(want[k]["mean"])
        assert got[k]["gap_max"] == pytest.approx(want[k]["mx"])


@pytest.mark.parametrize("text,want", [
    ("2019-7-5", dt.datetime(2019, 7, 5)),
    ("2019-07-05 08:09:10", dt.datetime(2019, 7, 5, 8, 9, 10)),
    ("20190705080910", dt.datetime(2019, 7, 5, 8, 9, 10)),
    ("20190705", dt.datetime(2019, 7, 5)),
    ("2019/7/5", dt.datetime(2019, 7, 5)),
    ("2019/07/05 08:09", dt.datetime(2019, 7, 5, 8, 9)),
    ("2019/07/05 08:09:10", dt.datetime(2019, 7, 5, 8, 9, 10)),
    ("2019-07-05 08:09", dt.datetime(2019, 7, 5, 8, 9)),
    ("2019-07-05T08:09:10.000+08:00", dt.datetime(2019, 7, 5, 8, 9, 10)),
    ("7/5/2019 8:09:10", dt.datetime(2019, 7, 5, 8, 9, 10)),
    ("  2019-7-5  ", dt.datetime(2019, 7, 5)),
    ("0000-00-00", None), ("--", None), ("", None), (None, None), ("2019-07-05x", None),
])
def test_timestamp_layouts(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parse_timestamps("t").alias("p")).first()["p"]
    assert got == want


def test_ingest_is_idempotent_and_quarantines_undated_lines(spark, data_root, tmp_path):
    raw = read_table(spark, os.path.join(data_root, "odd"), "trade_lines")
    first = ingest.write_trade_lines(raw, str(tmp_path / "a"), dt.date(2019, 8, 1))
    clean = ingest.read_clean_lines(spark, first.table)
    assert clean.count() == raw.where(F.col("order_time").isNotNull()).distinct().count()
    assert clean.groupBy("order_id", "line_no").count().where("count > 1").count() == 0
    assert spark.read.parquet(first.rejects).where(F.col("order_time").isNotNull()).count() == 0
    # Ingesting the output again, and rerunning into the same folder, changes nothing.
    before = Counter(tuple(r) for r in clean.collect())
    again = ingest.write_trade_lines(clean, str(tmp_path / "b"), dt.date(2019, 8, 1))
    assert Counter(tuple(r) for r in ingest.read_clean_lines(spark, again.table).collect()) == before
    rerun = ingest.write_trade_lines(raw, str(tmp_path / "a"), dt.date(2019, 8, 1))
    assert Counter(tuple(r) for r in ingest.read_clean_lines(spark, rerun.table).collect()) == before
