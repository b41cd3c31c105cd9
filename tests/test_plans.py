"""Properties of the physical plans that the jobs rely on to scale.

No job evaluates Python on fact rows or pairs all rows of two inputs; indicator jobs
never sort a whole key or the whole table in one window partition; date windows reach the Parquet scan as pushed
filters; and scans read only the columns a job uses.
"""

from __future__ import annotations

import inspect
import os
import re

import pytest

from creditlens.plans import credit, exposure, loanbook, quality
from creditlens.sources.tables import read_table


def _plan(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + "\n" + qe.optimizedPlan().toString()


def _jobs():
    out = []
    for module in (credit, exposure, loanbook, quality):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                out.append(pytest.param(fn, id=name[4:]))
    return out


@pytest.mark.parametrize("job", _jobs())
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


@pytest.mark.parametrize("job", _jobs())
def test_no_row_pairing_joins(spark, data_root, job):
    """No job pairs all rows of two inputs; report totals are scalar subqueries, not joins.

    Only scoring attaches a nested-loop join: the one-row indicator bounds and the bounded
    grade-band table of the credit policy.
    """
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    if job.__module__ != credit.__name__:
        assert "BroadcastNestedLoopJoin" not in plan


def run_calibration(spark, root):
    """The bounds of a calibration before they are stored; the job returns what it has stored."""
    return credit.calibrate_population(read_table(spark, root, "trade_lines"), credit.DEFAULT_AS_OF)[1]


INDICATOR_JOBS = [quality.run_buyer_indicators, quality.run_seller_indicators, quality.run_company_indicators,
                  quality.run_order_gap_stats, credit.run_application_indicators, run_calibration,
                  loanbook.run_loan_gap_stats]


@pytest.mark.parametrize("job", INDICATOR_JOBS, ids=lambda f: f.__name__[4:])
def test_indicator_windows_are_partitioned(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    specs = re.findall(r"windowspecdefinition\(([^,()]*)", plan)
    assert specs
    for first in specs:
        assert not _unpartitioned(first), plan


def _unpartitioned(first_item: str) -> bool:
    """The first item of a window spec is an ordering or a frame only when nothing partitions it."""
    return bool(re.search(r" (ASC|DESC)\b", first_item)) or first_item.startswith("specifiedwindowframe")


def test_unpartitioned_window_is_detected(spark, data_root):
    # The rank offsets use one window over one row per integer score part (bounded by the
    # score range); the check above must be able to see such a window.
    plan = credit.run_score_rank(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert any(_unpartitioned(first) for first in re.findall(r"windowspecdefinition\(([^,()]*)", plan))


def test_lookback_reaches_the_scan(spark, data_root):
    plan = credit.run_filter_lookback(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(order_time", plan)


def test_scans_read_only_used_columns(spark, data_root):
    plan = quality.run_trade_span(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        names = {part.split(":")[0] for part in schema.split(",")}
        assert names <= {"company_id", "order_time"}, names
