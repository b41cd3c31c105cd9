"""Scores, decisions and small operators against results worked out in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from pathlib import Path

import pytest

from creditlens.functions.policy import load_bands, load_credit_rules, load_weights
from creditlens.operators import cleaning
from creditlens.operators import scorecard as sc
from creditlens.plans import credit
from creditlens.sources import sinks
from creditlens.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def inputs(spark, root):
    weights, bands = load_weights(read_table(spark, root, "score_weights")), load_bands(read_table(spark, root, "grade_bands"))
    rules = load_credit_rules(read_table(spark, root, "credit_rules"), dt.date(2019, 8, 1))
    return read_table(spark, root, "credit_applications"), read_table(spark, root, "trade_lines"), weights, bands, rules


def _plain_scores(applications, population, weights):
    """Score of each application against the population's bounds, widened by all applications."""
    out = Counter()
    for w in weights:
        known = [float(r[w.name]) for r in population if r[w.name] is not None]
        mine = {r["register_no"]: float(r[w.name] or 0) for r in applications}
        low, high = round(min(known + list(mine.values())), 4), round(max(known + list(mine.values())), 4)
        mean = round(sum(known) / len(known), 4)
        for key, x in mine.items():
            top = {"max": x - low, "min": high - x, "avg": 1 - abs(x - mean)}[w.direction]
            out[key] += w.weight * (round(abs(top / (high - low)), 4) if high > low else w.direction != "max")
    return out


def test_applications_are_scored_and_decided(inputs):
    applications, lines, weights, bands, rules = inputs
    names = [w.name for w in weights]
    known = [r for r in credit.application_indicators(applications, lines, rules).collect() if r["sale_order_count"] is not None]
    population = credit.calibrate_population(lines, rules.as_of, names=names)[0].collect()
    want = _plain_scores(known, population, weights)
    got = {r["register_no"]: r for r in credit.score_applications(*inputs).collect()}
    assert {k: r["score"] for k, r in got.items()} == pytest.approx(dict(want), abs=2e-4) and len(want) > 2
    passing = {b.grade for b in bands if b.result.strip() == "0"}
    for row in known:
        decided, buy, sale = got[row["register_no"]], row["month_amt_orders"] or 0, row["sale_month_amt_orders"] or 0
        failed = ("grade" if decided["grade"] not in passing else "buy" if not buy > 0 else "sale" if not sale > 0
                  else "ratio" if not buy / sale < 2 else None)
        limit = 0 if failed else min(3 * buy, 3 * sale, *([float(decided["ceiling"])] if decided["ceiling"] else []))
        assert (decided["reason"], decided["decision"]) == (failed, int(failed is not None))
        assert decided["credit_limit"] == pytest.approx(limit, abs=1e-4)
        assert decided["clamped_score"] == min(max(decided["score"], 0), 100)


def test_refreshed_decisions_replace_only_repeat_applicants(spark, root, inputs):
    applications, lines, *policy = inputs
    rows = applications.collect()
    times = Counter(r["company_id"] for r in rows)
    repeated = {r["register_no"] for r in rows if times[r["company_id"]] > 1}
    out = {r["register_no"]: r for r in credit.run_refresh_application_decisions(spark, root).collect()}
    again = applications.where(applications["register_no"].isin(*repeated or {""}))
    fresh = {r["register_no"]: r for r in credit.approval_records(credit.score_applications(again, lines, *policy)).collect()}
    assert {k: out[k] for k in fresh} == fresh
    assert set(out) - repeated and len(out) == len(set(out))


def test_out_of_range_scores(spark):
    scores = spark.createDataFrame([(-3.0,), (0.0,), (95.0,), (130.0,)], "score double")
    column = lambda policy, name="clamped_score": [r[name] for r in sc.clamp_score(scores, policy).collect()]
    assert column("clamp100") == [0, 0, 95, 100] and column("clamp90") == [0, 0, 90, 90]
    assert column("mark_n") == [0.0001, 0, 95, 0.0001] and column("mark_n", "exception_grade") == ["N", None, None, "N"]


def test_recoding_and_filling(spark):
    rows = spark.createDataFrame([("0", 1.0), ("7", None), (None, float("nan"))], "code string, x double")
    labels = rows.select(cleaning.recode("code", {"0": "active"}).alias("kept"), cleaning.recode("code", {"0": "active"}, False).alias("known"))
    assert [tuple(r) for r in labels.collect()] == [("active", "active"), ("7", None), (None, None)]
    assert [r["x"] for r in cleaning.fill_missing(rows, 5.0, ["x"]).collect()] == [1.0, 5.0, 5.0]


def test_json_keeps_nested_fields_and_nulls(spark, tmp_path):
    rows = spark.createDataFrame([(1, None, {"a": None})], "id int, name string, tags map<string, int>").coalesce(1)
    sinks.sink_json(rows, str(tmp_path / "j"))
    [part] = Path(tmp_path / "j").glob("part-*")
    assert json.loads(part.read_text()) == {"id": 1, "name": None, "tags": {"a": None}}


def test_whitelist_additions_are_taken_as_they_are(spark):
    schema = "company_id long, id_no string, credit_limit int, audit_time date, status int, sign_status int"
    day = dt.date(2019, 7, 1)
    grants = spark.createDataFrame([(1, "a", 5, day, 0, 0), (1, "a", 9, day, 0, 0), (2, "b", 5, day, 1, 0)], schema)
    new = spark.createDataFrame([(2, "b", 7, day, 1, 1), (1, "a", 3, day, 0, 0)], schema)
    got = sorted((r["company_id"], r["credit_limit"], r["added"]) for r in cleaning.extend_whitelist(grants, new).collect())
    assert got == [(1, 3, True), (1, 9, False), (2, 7, True)]
