"""Applications scored as a stream: batches and restarts against scoring one after another."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from creditlens.functions.policy import load_bands, load_credit_rules, load_weights
from creditlens.operators.asof import daily_activity, indicators_as_of
from creditlens.plans.credit import store_calibration
from creditlens.sources.tables import read_table
from creditlens.streaming.scoring import ApplicationScoring

START = dt.date(2017, 8, 1)


def _one_by_one(rows, weights, start):
    """Scores in order of apply time, each application widening the bounds for itself and the next ones."""
    low, high = ({r["index_name"]: r[side] for r in start} for side in ("min", "max"))
    mean = {r["index_name"]: r["avg"] for r in start}
    out = {}
    for row in sorted(rows, key=lambda r: (r["apply_time"], r["register_no"])):
        total = 0.0
        for w in weights:
            x = float(row[w.name] or 0)
            a, b = low[w.name], high[w.name] = round(min(low[w.name], x), 4), round(max(high[w.name], x), 4)
            top = {"max": x - a, "min": b - x, "avg": 1 - abs(x - mean[w.name])}[w.direction]
            total += w.weight * (round(abs(top / (b - a)), 4) if b > a else w.direction != "max")
        out[row["register_no"]] = total
    return out


def test_batches_and_restarts_do_not_change_scores(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    lines, applications = (read_table(spark, root, t) for t in ("trade_lines", "credit_applications"))
    weights, bands = load_weights(read_table(spark, root, "score_weights")), load_bands(read_table(spark, root, "grade_bands"))
    rules = load_credit_rules(read_table(spark, root, "credit_rules"), START)
    start = store_calibration(lines, str(tmp_path / "calibration"), START, None, [w.name for w in weights]).bounds
    daily = daily_activity(lines)

    requests = applications.selectExpr("register_no", "company_id", "apply_time", "to_date(apply_time) as as_of")
    rows = indicators_as_of(daily, requests, "register_no", rules.buy_years, rules.sale_years).collect()
    able = [r for r in rows if r["purchase_lines"] and r["sale_lines"]]
    want = _one_by_one(able, weights, start.collect())
    assert len(want) > 2

    waves = applications.orderBy("apply_time", "register_no").collect()
    for name, cuts in (("whole", [0, len(waves)]), ("waves", [0, 7, 8, len(waves)])):
        job = ApplicationScoring(daily, weights, bands, rules, start, str(tmp_path / name))
        for low, high in zip(cuts[:-1], cuts[1:]):
            spark.createDataFrame(waves[low:high], applications.schema).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}-in"))
            job.start_stream(spark, str(tmp_path / f"{name}-in"), applications.schema, str(tmp_path / f"{name}-ckpt")).awaitTermination()
        assert {r["register_no"]: r["score"] for r in job.scores(spark).collect()} == pytest.approx(want, abs=2e-4)
        assert job.unscorable(spark).count() == len(rows) - len(able)
    # A replayed batch finds the bounds that it began with.
    before = sorted(map(tuple, job.scores(spark).collect()))
    job.score_batch(spark.createDataFrame(waves[8:], applications.schema), 2)
    assert sorted(map(tuple, job.scores(spark).collect())) == before
