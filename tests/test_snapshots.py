"""Keyed snapshots, database reads by key range, large workbooks, and links worked out by hand."""

from __future__ import annotations

import io
import os
import tracemalloc
import uuid
import zipfile

from creditlens.operators import merchants
from creditlens.plans import credit
from creditlens.sources import  snapshots


def test_only_touched_parts_are_written_again(spark, tmp_path):
    path = str(tmp_path / "s")
    old = spark.createDataFrame([(f"k{i}", i) for i in range(40)], "id string, n int")
    snapshots.write_snapshot(old, path, ["id"], 8)
    times = lambda: {p: os.stat(os.path.join(path, p)).st_mtime_ns for p in os.listdir(path) if p.startswith("part=")}
    before = times()
    fresh = spark.createDataFrame([("k3", -3), ("new", 99), (None, 7)], "id string, n int")
    got = dict(map(tuple, snapshots.replace_rows(path, fresh, ["id"], 8).collect()))
    assert got == {f"k{i}": i for i in range(40)} | {"k3": -3, "new": 99, None: 7}
    assert 1 <= sum(before.get(p) != t for p, t in times().items()) <= 3


def test_unscorable_applications_can_be_read_later(spark, tmp_path):
    sides = spark.createDataFrame([("a", 1, 2, 3, True), ("b", 2, 0, 3, False)],
                                  "register_no string, company_id long, purchase_lines long, sale_lines long, scorable boolean")
    kept = spark.read.parquet(credit.write_unscorable(sides, str(tmp_path / "u"))).collect()
    assert [tuple(r) for r in kept] == [("b", 2, 0, 3)]


def test_cadence_covers_borrowers_named_in_grants(spark):
    companies = spark.createDataFrame([(1, "c1", "owner"), (2, "c2", "other")], "company_id long, certificate_num string, legal_person_id string")
    grants = spark.createDataFrame([(1, "wife"), (1, "owner"), (1, "owner")], "company_id long, id_no string")
    orders = spark.createDataFrame([(1, 2.0), (2, 3.0)], "company_id long, avg_tran_day double")
    loans = spark.createDataFrame([("owner", 30.0), ("wife", 60.0)], "id_no string, gap_mean double")
    out = merchants.order_vs_loan_cadence(orders, loans, companies, grants).collect()
    assert sorted(map(tuple, out)) == [(1, "c1", "owner", 2.0, 30.0), (1, "c1", "wife", 2.0, 60.0)]
