"""Jobs without reference SQL, checked against other computations of the same thing.

Wide indicator tables must agree with the single-family jobs (each of which has its
own reference SQL); the one-scan, two-role computation must agree with separate
buyer and seller passes; approximate jobs must fall within their stated accuracy of
the exact answer; running bounds must agree with a replay of applications one by one.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditlens.functions.policy import Weight
from creditlens.operators import indicators as ind
from creditlens.operators import scorecard as sc
from creditlens.plans import quality
from creditlens.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]
AS_OF = quality.AS_OF

SINGLE_FAMILY_JOBS = (
    quality.run_trade_span, quality.run_status_counts, quality.run_cancelled_amount, quality.run_completion_rate,
    quality.run_order_cycle, quality.run_finished_amount, quality.run_discount_usage,
    quality.run_shipment_shortfall, quality.run_receipt_shortfall, quality.run_category_breadth,
    quality.run_weekly_activity, quality.run_monthly_activity, quality.run_trailing_activity,
    quality.run_order_gap_stats,
)


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("folder", FOLDERS)
def test_buyer_indicators_agree_with_single_family_jobs(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    wide = _rows(quality.run_buyer_indicators(spark, root), "company_id")
    for job in SINGLE_FAMILY_JOBS:
        part = _rows(job(spark, root), "company_id")
        assert set(part) == set(wide), job.__name__
        for key, row in part.items():
            for col, value in row.items():
                assert _same(wide[key][col], value), (job.__name__, key, col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_two_role_pass_agrees_with_separate_passes(spark, data_root, folder):
    lines = read_table(spark, os.path.join(data_root, folder), "trade_lines")
    one_pass = _rows(ind.company_indicators(lines, lines, AS_OF), "company_id")
    buy = ind.trade_indicators(lines, "company_id", AS_OF, ind.GROUPS, ind.BUYER)
    sell = ind.trade_indicators(lines, "seller_id", AS_OF, ind.GROUPS, ind.SELLER, prefix="sale_")
    separate = _rows(buy.join(sell.withColumnRenamed("seller_id", "company_id"), "company_id", "left"), "company_id")
    assert set(one_pass) == set(separate)
    for key, row in separate.items():
        for col, value in row.items():
            assert _same(one_pass[key][col], value), (key, col)


def test_indicator_bounds_match_pandas(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "trade_lines")
    indicators = ind.company_indicators(lines, lines, AS_OF)
    bounds = {r["index_name"]: r for r in sc.indicator_bounds(indicators, ind.ALL_NUMERIC_INDICATORS).collect()}
    frame = indicators.toPandas()
    for name in ind.ALL_NUMERIC_INDICATORS:
        col = pd.to_numeric(frame[name], errors="coerce").dropna()
        assert bounds[name]["max"] == pytest.approx(round(col.max(), 4), abs=1e-9), name
        assert bounds[name]["min"] == pytest.approx(round(col.min(), 4), abs=1e-9), name
        assert bounds[name]["avg"] == pytest.approx(col.mean(), abs=1e-4), name


def test_approximate_buyers_per_month_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    approx = {r["month"]: r["buyers"] for r in quality.run_approx_buyers_per_month(spark, root).collect()}
    lines = read_table(spark, root, "trade_lines").where(F.col("company_id").isNotNull() & F.col("order_time").isNotNull())
    exact = {r["month"]: r["n"] for r in lines.groupBy(F.date_format("order_time", "yyyy-MM").alias("month"))
                                            .agg(F.count_distinct("company_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= max(1, 0.05 * n), month


def test_approximate_order_quantiles_within_one_percent_of_rank(spark, data_root):
    from creditlens.operators import merchants as mr
    root = os.path.join(data_root, "sf0.01")
    got = quality.run_approx_order_quantiles(spark, root).first()
    amounts = sorted(float(r["amount"]) for r in mr.orders(read_table(spark, root, "trade_lines"))
                     .where(F.col("amount").isNotNull()).collect())
    n = len(amounts)
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        value = got[name]
        assert value in amounts, name
        ranks = [i for i, a in enumerate(amounts) if a == value]
        assert min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1, name


def test_running_bounds_replay_one_by_one(spark):
    weights = [Weight("x", 60.0, "max"), Weight("y", 40.0, "min")]
    stored = spark.createDataFrame([("x", 10.0, 0.0, 5.0), ("y", 4.0, 1.0, 2.0), ("z", 9.0, 9.0, 9.0)],
                                   "index_name string, max double, min double, avg double")
    base = dt.datetime(2019, 7, 1, 9)
    apps = [("a1", base, 12.0, 2.0), ("a2", base + dt.timedelta(hours=1), 3.0, 0.5),
            ("a3", base + dt.timedelta(days=1), None, 7.0), ("a4", base + dt.timedelta(days=1, hours=2), -1.0, 3.0),
            ("a5", base + dt.timedelta(days=3), 11.0, None)]
    indicators = spark.createDataFrame(apps, "register_no string, apply_time timestamp_ntz, x double, y double")
    got = {(r["register_no"], r["index_name"]): (r["min"], r["max"])
           for r in sc.running_bounds(stored, indicators, weights, ["apply_time"], ["register_no"]).collect()}
    lo = {"x": 0.0, "y": 1.0}
    hi = {"x": 10.0, "y": 4.0}
    for reg, _, x, y in sorted(apps, key=lambda a: a[1]):
        for name, v in (("x", x), ("y", y)):
            v = 0.0 if v is None else v
            lo[name], hi[name] = min(lo[name], v), max(hi[name], v)
            assert got[(reg, name)] == (lo[name], hi[name]), (reg, name)
