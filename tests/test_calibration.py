"""Stored calibrations: what is published, what a reader finds, and scores worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from creditlens.functions.policy import Weight
from creditlens.plans import credit
from creditlens.plans.calibration import publish_calibration, read_calibration

SCHEMA = "company_id long, a double, b double"


def test_only_complete_calibrations_are_found(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(LookupError):
        read_calibration(spark, folder)
    first, second = (spark.createDataFrame([(1, x, None), (2, 4.0, 2.0)], SCHEMA) for x in (0.0, 1.0))
    publish_calibration(first, folder, dt.date(2019, 6, 1), ["a", "b"])
    publish_calibration(second, folder, dt.date(2019, 7, 1), ["a", "b"])
    broken = second.selectExpr("company_id", "assert_true(company_id < 2) is null as a", "b")
    with pytest.raises(Exception, match="company_id"):
        publish_calibration(broken, folder, dt.date(2019, 8, 1), ["b"])
    assert read_calibration(spark, folder).as_of == dt.date(2019, 7, 1)
    june = read_calibration(spark, folder, dt.date(2019, 6, 30))
    assert june.as_of == dt.date(2019, 6, 1)
    assert {tuple(r) for r in june.bounds.select("index_name", "min", "max", "avg").collect()} == {("a", 0, 4, 2), ("b", 2, 2, 2)}
    publish_calibration(second, folder, dt.date(2019, 6, 1), ["a", "b"])
    assert read_calibration(spark, folder, dt.date(2019, 6, 1)).bounds.where("index_name = 'a'").first()["min"] == 1


def test_values_outside_the_stored_bounds_are_not_clipped(spark, tmp_path):
    stored = publish_calibration(spark.createDataFrame([(1, 0.0, 1.0), (2, 4.0, 3.0)], SCHEMA), str(tmp_path), dt.date(2019, 7, 1), ["a", "b"])
    now = spark.createDataFrame([(1, 6.0, 1.0), (9, None, 4.0)], SCHEMA)
    weights = [Weight("a", 60.0, "max"), Weight("b", 40.0, "min")]
    scores = {r[0]: r[1] for r in credit.score_against(now, stored.bounds, weights).collect()}
    # Company 1: 6/4 of 60, and all of 40.  Company 9: nothing of 60, and |3 - 4| / 2 of 40.
    assert scores == {1: 130.0, 9: 20.0}
