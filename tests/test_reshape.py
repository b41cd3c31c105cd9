"""Reshaping helpers on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.operators import reshape as rs
from creditlens.operators.tabulate import with_scalars


def test_conform_renames_casts_and_fills(spark):
    raw = spark.createDataFrame([("7", "12.50", "x", "junk"), ("oops", None, "y", "1")],
                                "ORDER_ID string, PAY string, STATUS string, extra string")
    schema = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("pay_amt", T.DecimalType(18, 2)),
                           T.StructField("order_status", T.StringType()),
                           T.StructField("seller_id", T.LongType())])
    out = rs.conform(raw, {"order_id": "ORDER_ID", "pay_amt": "PAY", "order_status": "STATUS"}, schema)
    assert out.columns == ["order_id", "pay_amt", "order_status", "seller_id"]
    assert [tuple(r) for r in out.collect()] == [(7, Decimal("12.50"), "x", None), (None, None, "y", None)]


def test_parse_time_columns_by_name(spark):
    df = spark.createDataFrame([("2019/7/5 8:09", "20190705", "2019-07-05", 3)],
                               "apply_time string, DueDate string, note string, n int")
    out = rs.parse_time_columns(df).first()
    assert out["apply_time"] == dt.datetime(2019, 7, 5, 8, 9)
    assert out["DueDate"] == dt.datetime(2019, 7, 5)
    assert out["note"] == "2019-07-05" and out["n"] == 3


def test_calendar_keys_pair_calendar_year_with_iso_week(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 12, 30, 10),)], "t timestamp_ntz")
    r = df.select(*rs.calendar_keys("t")).first()
    assert (r["year"], r["week"], r["month"], r["date"], r["month_key"]) == (2019, 1, 12, dt.date(2019, 12, 30),
                                                                             "2019-12")


def test_pivot_measures_fills_empty_cells(spark):
    rows = [("a", "x", 1.0), ("a", "x", 3.0), ("a", "y", 5.0), ("b", "y", 2.0), ("b", None, 9.0), ("b", "z", 1.0)]
    df = spark.createDataFrame(rows, "k string, p string, v double")
    out = rs.pivot_measures(df, ["k"], "p", ["x", "y"], {"n": lambda: F.count(F.lit(1)), "total": lambda: F.sum("v")},
                            fill={"n": 0})
    got = {r["k"]: tuple(r)[1:] for r in out.collect()}
    assert out.columns == ["k", "x_n", "x_total", "y_n", "y_total"]
    assert got == {"a": (2, 4.0, 1, 5.0), "b": (0, None, 1, 2.0)}


def test_display_units_and_percent_text(spark):
    df = spark.createDataFrame([(Decimal("123456789.00"), 0.123456), (None, None)], "amt decimal(18,2), share double")
    r = df.select(rs.in_units("amt", rs.WAN).alias("wan"), rs.in_units("amt", rs.YI).alias("yi"),
                  rs.percent_text("share").alias("pct")).collect()
    assert (r[0]["wan"], r[0]["yi"], r[0]["pct"]) == (12345.68, 1.23, "12.346%")
    assert (r[1]["wan"], r[1]["pct"]) == (None, None)


def test_running_total_per_key_and_sorting(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 5.0), ("b", 2, None)], "k string, m int, v double")
    out = rs.running_total(df, ["k"], ["m"], "v", "cum")
    got = {(r["k"], r["m"]): r["cum"] for r in out.collect()}
    assert got == {("a", 1): 1.0, ("a", 2): 3.0, ("b", 1): 5.0, ("b", 2): 5.0}
    order = [(r["k"], r["v"]) for r in rs.sort_rows(df, [("v", True)]).collect()]
    assert order[-1] == ("b", None) and order[0] == ("b", 5.0)


def test_rename_from_dictionary_table_and_group_summary(spark):
    from creditlens.operators.cleaning import rename_from_table
    from creditlens.operators.tabulate import group_summary
    df = spark.createDataFrame([("P1", 10, 2.0, "x"), ("P1", 20, None, "y"), ("P2", 5, 1.0, "z")],
                               "PRODID string, AMT int, RATE double, NOTE string")
    names = spark.createDataFrame([("PRODID", "prod_id"), ("AMT", "amount"), ("MISSING", "other")],
                                  "old_name string, new_name string")
    renamed = rename_from_table(df, names)
    assert renamed.columns == ["prod_id", "amount", "RATE", "NOTE"]
    got = {r["prod_id"]: (r["amount"], r["RATE"]) for r in group_summary(renamed, ["prod_id"]).collect()}
    assert got == {"P1": (15.0, 2.0), "P2": (5.0, 1.0)}


def test_scalars_attach_to_every_row_and_are_null_when_empty(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 6.0)], "k int, v double")
    totals = df.agg(F.sum("v").alias("total"), F.count("*").alias("rows"))
    out = with_scalars(df, totals).orderBy("k").collect()
    assert [(r.k, r.total, r.rows) for r in out] == [(1, 8.0, 3), (2, 8.0, 3), (3, 8.0, 3)]
    empty = df.where(F.col("k") > 9).select(F.col("v").alias("total"))
    assert [r.total for r in with_scalars(df, empty).collect()] == [None, None, None]


def test_long_form_keeps_every_value_and_its_key(spark):
    months = spark.createDataFrame([("2019-01", 2, 1.5), (None, 3, None)], "month string, orders long, share double")
    total = spark.createDataFrame([(7,)], "orders long")
    bins = spark.createDataFrame([(0.5, 4)], "bin_lo double, merchants int")
    out = rs.long_form({"months": months, "total": total, "bins": bins}, keys=("bin_lo",))
    assert out.columns == ["report", "key", "measure", "value"]
    assert {tuple(r) for r in out.collect()} == {
        ("months", '{"month":"2019-01"}', "orders", 2.0), ("months", '{"month":"2019-01"}', "share", 1.5),
        ("months", '{"month":null}', "orders", 3.0), ("months", '{"month":null}', "share", None),
        ("total", "{}", "orders", 7.0), ("bins", '{"bin_lo":0.5}', "merchants", 4.0)}
