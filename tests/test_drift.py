"""Scorecard runs of many days against one run at a time, and loans followed by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from creditlens.functions.literals import ts_lit
from creditlens.functions.policy import load_bands, load_weights
from creditlens.operators.asof import daily_activity
from creditlens.plans import credit, drift
from creditlens.sources.tables import read_table


def test_runs_of_many_days_equal_single_runs(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, root, "trade_lines")
    weights, bands = load_weights(read_table(spark, root, "score_weights")), load_bands(read_table(spark, root, "grade_bands"))
    days = [dt.date(2017, 3, 1), dt.date(2019, 7, 1)]
    runs = drift.score_runs(daily_activity(lines), days, weights, bands).collect()
    for day in days:
        past = credit.lookback(lines, day, 2).where(F.col("order_time") < ts_lit(day))
        alone = {r[0]: r[1] for r in credit.population_weighted_score(past, weights, day).collect()}
        assert {r["company_id"]: r["score"] for r in runs if r["as_of"] == day} == pytest.approx(alone, abs=1e-9)
    mix = drift.grade_mix(spark.createDataFrame(runs)).collect()
    assert {r["month"] for r in mix} == {"2017-02", "2019-06"}
    assert sum(r["share"] for r in mix) == pytest.approx(2)
    assert sum(r["companies"] for r in mix) == len(runs)


def test_late_amounts_by_grade(spark):
    day, end = dt.date(2018, 8, 1), dt.date(2019, 8, 1)
    run = spark.createDataFrame([(1, "A"), (2, "A"), (3, None)], "company_id long, grade string")
    due = dt.date(2018, 12, 1)
    loans = spark.createDataFrame(
        [("n1", "M1", 100, day, due), ("n2", "M1", 50, day, due), ("n3", "M9", 10, day, due), ("n4", "M2", 70, day, None),
         ("n5", "M2", 70, dt.date(2018, 7, 31), due), ("n6", "x", 5, day, due)],
        "due_no string, merchant_no string, loan_amount int, loan_date date, due_date date")
    paid = spark.createDataFrame([("n1", 60, due), ("n1", 60, due), ("n1", 40, end), ("n2", 80, day)], "due_no string, capital int, repay_date date")
    got = {(r[0], r[1]): tuple(r)[2:] for r in drift.follow_loans(run, loans, paid, day, end).collect()}
    assert got == {(True, "A"): (2, 2, 150.0, 40.0, 40 / 150), (True, None): (1, 0, 0.0, 0.0, None), (False, None): (2, 2, 15.0, 15.0, 1.0)}


def test_month_ends_cover_the_ledger(spark):
    lines = spark.createDataFrame([(dt.datetime(2018, 11, 5),), (dt.datetime(2019, 1, 31, 23),), (None,)], "order_time timestamp_ntz")
    assert drift.month_ends(lines) == [dt.date(2018, 12, 1), dt.date(2019, 1, 1), dt.date(2019, 2, 1)]
    assert drift.month_ends(lines.limit(0)) == []
