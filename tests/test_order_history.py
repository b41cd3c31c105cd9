"""Merging order extracts into one history, and reports whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditlens.operators import annotations, linking, loans, merchants, profiles
from creditlens.plans import ingest
from creditlens.session import materialize
from creditlens.sources.tables import read_table

DAY = dt.datetime(2019, 5, 10, 9)
LINES = ("order_id long, line_no int, company_id long, order_time timestamp_ntz, pay_amt decimal(18,2), "
         "order_status string")


def test_extracts_merge_alike_in_every_order(spark, data_root, tmp_path):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "trade_lines").limit(600).persist()
    third = F.col("order_id") % 3
    old = lines.withColumn("order_status", F.lit("old"))
    extracts = {dt.date(2019, 5, 31): old.where(third < 2), dt.date(2019, 6, 30): lines.where(third > 0)}
    want = old.where(third == 0).unionByName(lines.where(third > 0)).distinct()
    dated, undated = want.where("order_time is not null"), want.where("order_time is null")
    for i, days in enumerate([*itertools.permutations(extracts), [*extracts, *extracts]]):
        for day in days:
            paths = ingest.write_trade_lines(extracts[day], str(tmp_path / str(i)), day)
        got = ingest.read_clean_lines(spark, paths.table)
        assert got.count() == dated.count() and got.exceptAll(dated).isEmpty()
        kept = spark.read.parquet(paths.rejects).select(*undated.columns)
        assert kept.count() == undated.count() and kept.exceptAll(undated).isEmpty()


def test_a_line_stands_in_one_month_whatever_the_order(spark, data_root, tmp_path):
    """Lines move to another month, get their date late or lose it; June loses all its lines."""
    plain = read_table(spark, os.path.join(data_root, "sf0.001"), "trade_lines").limit(300).persist()
    kind = F.col("order_id") % 4

    def dated(*times):
        time = F.when(kind == 0, times[0]).when(kind == 1, times[1]).when(kind == 2, times[2]).otherwise(F.lit("2019-05-02"))
        return plain.withColumn("order_time", time.cast("timestamp_ntz"))

    first = dated(F.lit("2019-06-01"), F.lit(None), F.lit("2019-04-01"))
    second = dated(F.lit("2019-07-01"), F.lit("2019-04-09"), F.lit(None)).where(kind < 3)
    third = dated(F.lit("2019-08-01"), F.lit("2019-04-09"), F.lit(None)).where(kind == 0)
    extracts = {dt.date(2019, 6, 30): first, dt.date(2019, 7, 31): second, dt.date(2019, 8, 31): third}
    want = third.unionByName(second.where(kind > 0)).unionByName(first.where(kind == 3)).distinct()
    for i, days in enumerate([*itertools.permutations(extracts), [*extracts, *extracts]]):
        for day in days:
            paths = ingest.write_trade_lines(extracts[day], str(tmp_path / str(i)), day)
        stored = spark.read.parquet(paths.table)
        assert stored.count() == want.count() and stored.select(*want.columns).exceptAll(want).isEmpty()
        months = {r[0]: r[1] for r in stored.groupBy("order_month").agg(F.min(kind)).collect()}
        assert months == {"2019-08": 0, "2019-04": 1, "undated": 2, "2019-05": 3}


def test_lines_without_a_number_are_kept_apart(spark, data_root, tmp_path):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "trade_lines").distinct().limit(50).withColumn("line_no", F.lit(None).cast("int"))
    for day in (1, 2):
        paths = ingest.write_trade_lines(lines, str(tmp_path), dt.date(2019, 8, day))
    assert spark.read.parquet(paths.table).count() == 50


def test_an_extract_is_looked_over_while_it_is_saved(spark, data_root, tmp_path, monkeypatch):
    """Its months and order numbers need no scan of their own; extracts without lines or order numbers are loaded too."""
    plans = []

    def saved(df, name="saved"):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(ingest, "materialize", saved)
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "trade_lines").distinct().limit(50).persist()
    nameless = lines.withColumn("order_id", F.lit(None).cast("long"))
    nothing = spark.createDataFrame([], lines.schema)
    for extract in (lines, nothing, lines.where("order_id < -1"), nameless, nameless):
        paths = ingest.write_trade_lines(extract, str(tmp_path), dt.date(2019, 8, 1))
    stored = spark.read.parquet(paths.table).select(*lines.columns)
    want = lines.unionByName(nameless.distinct())
    assert stored.count() == want.count() and stored.exceptAll(want).isEmpty()
    assert len(plans) == 4 and all("CollectMetrics" in plan for plan in plans)


def test_an_order_is_formed_from_all_its_lines(spark):
    rows = [(1, 1, 7, DAY, 10, "a"), (1, 2, None, DAY, 5, "a"), (1, 2, None, DAY, 5, "a"), (2, 1, 8, DAY, 1, "a")]
    grants = spark.createDataFrame([(7, "p"), (8, "q")], "company_id long, id_no string")
    notes = spark.createDataFrame([("p",)], "id_no string")
    out = linking.borrower_orders(spark.createDataFrame([(*r[:4], Decimal(r[4]), r[5]) for r in rows],
                                                        LINES), grants, notes).collect()
    assert [tuple(r) for r in out] == [(1, 7, DAY, 15.0, 2)]


def test_run_rate_counts_later_orders_and_divides_safely(spark):
    orders = spark.createDataFrame(
        [(1, dt.datetime(2019, 8, 1), 30.0), (2, dt.datetime(2019, 8, 1, 12), 50.0), (1, dt.datetime(2019, 7, 3), 30.0)],
        "company_id long, order_time timestamp_ntz, amount double")
    out = {r[0]: tuple(r)[1:] for r in merchants.merchant_run_rate(orders, dt.date(2019, 8, 1)).collect()}
    assert out == {1: (30, 2, 60.0, 2.0, 60.0), 2: (0, 1, 50.0, None, None)}


def test_industry_row_keeps_fractions_of_counts(spark):
    profile = spark.createDataFrame([("a", 1), ("b", 2), ("c", 2)], "name string, orders long")
    rows = {r["name"]: r["orders"] for r in profiles.industry_average_row(profile, "name", "all").collect()}
    assert rows == {"a": 1.0, "b": 2.0, "c": 2.0, "all": 1.6667}


def test_one_payload_per_task(spark):
    boxes = spark.createDataFrame(
        [(d, 0, 0, "x.png", 5.0, 5.0, 2.0, 2.0, f"v{d}") for d in (3, 1, 2)],
        "doc_id long, image_pos int, component_pos int, image_name string, x double, y double, width double, "
        "height double, content_value string")
    tasks = spark.createDataFrame([("x.png", 9, 0), ("x.png", 4, 0)], "name string, task_id long, position int")
    out = annotations.build_label_payloads(boxes, tasks).collect()
    assert [(r["task_id"], r["doc_id"]) for r in out] == [(9, 1)]
    assert json.loads(out[0]["payload"])["labels"][0]["content"]["value"] == "v1"


def test_business_summary_by_scope(spark):
    july, june = dt.date(2019, 7, 5), dt.date(2019, 6, 5)
    white = spark.createDataFrame([("a", 100, july), ("b", 50, june)], "id_no string, credit_limit int, audit_time date")
    notes = spark.createDataFrame([("1", "a", 10, june), ("2", "a", 20, july), ("3", "b", 5, july)],
                                  "due_no string, id_no string, loan_amount int, loan_date date")
    paid = spark.createDataFrame([("1", "z", 4, 3, july), ("1", "z", 4, 3, july), ("3", "b", 2, 1, july), ("9", "b", 7, 3, july)],
                                 "due_no string, id_no string, capital int, repay_source int, repay_date date")
    out = {r[0]: tuple(r)[1:] for r in loans.month_business_summary(white, notes, paid, "2019-07").collect()}
    assert out == {"all": (2, 150.0, 2, 35.0, 6.0, 1, 1, 4.0), "month": (1, 100.0, 2, 25.0, 6.0, 1, 1, 4.0),
                   "new_borrowers": (1, 50.0, 1, 5.0, 2.0, 0, 0, 0.0)}


@pytest.mark.parametrize("report", [merchants.orders, merchants.merchant_month_matrix, merchants.product_ranking])
def test_order_reports_read_only_their_columns(spark, data_root, report):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "trade_lines")
    plan = report(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "product_name" not in plan.split("Relation")[0] and "buyer_name" not in plan.split("Relation")[0]


@pytest.fixture
def many_tasks(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def writers(spark, table):
    """The tasks that wrote the lines of each order, by the number in their files' names."""
    part = F.regexp_extract(F.input_file_name(), "part-([0-9]+)-", 1)
    lines = spark.read.parquet(table).select("order_id", part.alias("part"))
    return [r["tasks"] for r in lines.groupBy("order_id").agg(F.count_distinct("part").alias("tasks")).collect()]


def spread_lines(spark, data_root):
    """Each line three times under line numbers of its own, in three months."""
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "trade_lines").where("order_time is not null").limit(300)
    copies = lines.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(3))))
    return (copies.withColumn("line_no", (F.col("line_no") * 3 + F.col("_n")).cast("int"))
            .withColumn("order_time", F.expr("cast(add_months(order_time, _n) as timestamp_ntz)")).drop("_n").persist())


def test_the_task_that_compares_versions_writes_them(spark, data_root, tmp_path, many_tasks):
    """An order with lines in several months is not moved a second time to be filed by month."""
    paths = ingest.write_trade_lines(spread_lines(spark, data_root), str(tmp_path), dt.date(2019, 7, 31))
    tasks = writers(spark, paths.table)
    assert sum(tasks) < 1.1 * len(tasks)


def test_a_later_extract_is_moved_once_too(spark, data_root, tmp_path, many_tasks):
    lines = spread_lines(spark, data_root)
    for day in (dt.date(2019, 6, 30), dt.date(2019, 7, 31)):
        paths = ingest.write_trade_lines(lines, str(tmp_path), day)
    tasks = writers(spark, paths.table)
    assert sum(tasks) < 1.1 * len(tasks)
    assert ingest.read_clean_lines(spark, paths.table).count() == lines.select("order_id", "line_no").distinct().count()


def test_merchant_months_count_each_order_once_per_margin(spark):
    """An order of two merchants and two months counts once in every total; lines without a number count in none."""
    june, july = dt.datetime(2019, 6, 1), dt.datetime(2019, 7, 1)
    rows = [(1, 1, 7, june), (1, 2, 7, july), (1, 3, 8, june), (1, 3, 8, june), (2, 1, 7, june), (None, 1, 7, june), (3, 1, None, june)]
    lines = spark.createDataFrame([(*r, Decimal(2), 3.0, Decimal(1), Decimal(5)) for r in rows],
                                  "order_id long, line_no int, company_id long, order_time timestamp_ntz, unit_price decimal(18,2), "
                                  "order_num double, discount_amt decimal(18,2), pay_amt decimal(18,2)")
    matrix = merchants.merchant_month_matrix(lines)
    got = {(r["company_id"], r["month"]): (r["orders"], r["paid"], r["ordered"]) for r in matrix.collect()}
    assert got == {(7, "2019-06"): (2, 15, 18), (7, "2019-07"): (1, 5, 6), (8, "2019-06"): (1, 5, 6), (7, None): (2, 20, 24),
                   (8, None): (1, 5, 6), (None, "2019-06"): (2, 20, 24), (None, "2019-07"): (1, 5, 6), (None, None): (2, 25, 30)}
    # The cube is taken of sums, not of sets of order numbers.
    assert "distinct" not in matrix._jdf.queryExecution().analyzed().toString()


def test_new_lines_are_added_without_writing_the_history_again(spark, data_root, tmp_path):
    """Only May, where lines have earlier versions, is written again; a line given twice is kept once."""
    plain = read_table(spark, os.path.join(data_root, "sf0.001"), "trade_lines").where("order_time is not null").limit(400)
    month = F.when(F.col("order_id") % 2 == 0, "2019-05-02").otherwise("2019-06-02").cast("timestamp_ntz")
    lines = plain.dropDuplicates(["order_id", "line_no"]).withColumn("order_time", month).persist()
    late = lines.withColumn("order_id", -F.col("order_id"))
    moved = late.where("order_id % 2 = 0").withColumn("order_time", F.expr("timestamp_ntz'2019-04-02'"))
    changed = lines.where("order_id % 2 = 0").withColumn("order_status", F.lit("new"))

    def files(month):
        return set(spark.read.parquet(paths.table).where(F.col("order_month") == month).select(F.input_file_name()).distinct()
                   .toPandas().iloc[:, 0])

    paths = ingest.write_trade_lines(lines, str(tmp_path), dt.date(2019, 6, 30))
    may, june = files("2019-05"), files("2019-06")
    paths = ingest.write_trade_lines(late.unionByName(moved).unionByName(changed), str(tmp_path), dt.date(2019, 7, 31))
    assert june < files("2019-06") and not may & files("2019-05")
    got = ingest.read_clean_lines(spark, paths.table)
    assert got.count() == got.select("order_id", "line_no").distinct().count() == 2 * lines.count()
    want = lines.where("order_id % 2 != 0").unionByName(changed)
    assert got.where("order_id > 0").exceptAll(want).isEmpty()
