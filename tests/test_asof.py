"""Indicators as of each application's own day equal those of scoring each application alone."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from creditlens.functions.literals import ts_lit
from creditlens.functions.policy import load_credit_rules
from creditlens.operators import asof
from creditlens.operators import indicators as ind
from creditlens.plans.credit import application_indicators
from creditlens.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    return [read_table(spark, root, name) for name in ("trade_lines", "credit_applications", "credit_rules")]


def test_windows_equal_scoring_one_day_at_a_time(spark, tables):
    lines, applications, rule_table = tables
    rules = dataclasses.replace(load_credit_rules(rule_table, dt.date(2019, 8, 1)), sale_years=1)
    busy = lines.groupBy("seller_id").count().orderBy(F.desc("count")).first()[0]
    days = [dt.date(2018, 2, 28), dt.date(2019, 3, 7), dt.date(2019, 7, 31)]
    apps = applications.select("register_no", "company_id").limit(40).collect() + [("busy", busy), ("unknown", -5), ("none", None)]
    requests = spark.createDataFrame([(f"{r}-{d}", c, d) for r, c in apps for d in days], "register_no string, company_id long, as_of date")
    daily = asof.daily_activity(lines)
    got = {r["register_no"]: r.asDict() for r in asof.indicators_as_of(daily, requests, "register_no", 2, 1).collect()}
    assert len(got) == len(apps) * len(days)
    seen = 0
    for day in days:
        alone = application_indicators(requests.where(F.col("as_of") == F.lit(day)), lines.where(F.col("order_time") < ts_lit(day)),
                                       dataclasses.replace(rules, as_of=day)).collect()
        bought = {r["register_no"] for r in alone}
        assert {k for k, r in got.items() if r["as_of"] == day and r["purchase_lines"]} == bought
        for row in alone:
            mine = got[row["register_no"]]
            for name in (*ind.INDICATOR_COLUMNS, *["sale_" + c for c in ind.INDICATOR_COLUMNS]):
                assert mine[name] == (pytest.approx(row[name], rel=1e-9) if isinstance(row[name], float) else row[name]), (row["register_no"], name)
            seen += mine["sale_lines"] > 0
    assert seen >= 3


def test_midnight_belongs_to_the_day_it_begins(spark):
    """A line at the window's first midnight and one at its last are both outside; between them all count."""
    times = ["2017-05-10 00:00:00", "2017-05-10 00:00:01", "2019-05-09 23:59:59", "2019-05-10 00:00:00"]
    lines = spark.createDataFrame(
        [(i, 1, 7, None, t, ind.FINISHED, 1, 1.0, 1.0, 1.0, 1, 0, "a") for i, t in enumerate(times)],
        "order_id long, line_no int, company_id long, seller_id long, order_time string, order_status string, pay_amt int, "
        "order_num double, send_num double, receive_num double, unit_price int, discount_amt int, category string")
    lines = lines.withColumn("order_time", F.col("order_time").cast("timestamp_ntz"))
    request = spark.createDataFrame([("x", 7, dt.date(2019, 5, 10))], "register_no string, company_id long, as_of date")
    row = asof.indicators_as_of(asof.daily_activity(lines), request, "register_no", 2, 2).first()
    assert (row["purchase_lines"], row["sale_lines"], row["order_finish_count"], row["avg_tran_day"]) == (2, 0, 2, 730.0)


def test_windows_of_a_company_are_put_together_in_one_task(spark, tables):
    """Half-days move once, by company; the windows built from them are not shuffled again."""
    daily = asof.daily_activity(tables[0])
    asked = spark.createDataFrame([(1, dt.date(2019, 3, 7)), (2, dt.date(2019, 3, 7))], "company_id long, as_of date")
    plan = asof.window_indicators(daily, asked, 2, 2)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and all("hashpartitioning(company" in line and "_as_of" not in line.split("),")[0] for line in moved), plan


def test_months_are_counted_without_sets(spark):
    """Months count once each, whichever half-days they begin with; a window may begin inside one."""
    times = ["2017-05-09 10:00", "2017-05-10 00:00", "2017-05-10 12:00", "2017-05-31 12:00", "2017-06-01 00:00", "2017-06-01 08:00", "2018-05-02 08:00",
             "2019-05-01 09:00", "2019-05-01 09:00", None]
    rows = [(i, 1, c, None, t, status, 1, 1.0, 1.0, 1.0, 1, 0, "a") for c, status in ((7, ind.FINISHED), (8, ind.CANCELLED), (None, ind.FINISHED))
            for i, t in enumerate(times)]
    lines = spark.createDataFrame(
        rows, "order_id long, line_no int, company_id long, seller_id long, order_time string, order_status string, pay_amt int, "
        "order_num double, send_num double, receive_num double, unit_price int, discount_amt int, category string")
    daily = asof.daily_activity(lines.withColumn("order_time", F.col("order_time").cast("timestamp_ntz")))
    asked = spark.createDataFrame([(c, d) for c in (7, 8, None) for d in (dt.date(2019, 5, 10), dt.date(2017, 6, 1))], "company_id long, as_of date")
    found = asof.window_indicators(daily, asked, 2, 2).select("company_id", "as_of", "month_amt_orders")
    # 7 lines in 4 months, 4 lines in 1.
    assert {(r[0], str(r[1])): r[2] for r in found.collect()} == {
        (7, "2019-05-10"): 1.75, (7, "2017-06-01"): 4.0, (8, "2019-05-10"): 0.0, (8, "2017-06-01"): 0.0}
    # Sets would be kept as objects, for which all rows of all windows are sorted once there are many groups.
    assert "ObjectHashAggregate" not in found._jdf.queryExecution().executedPlan().toString()
