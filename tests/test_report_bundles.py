"""The report bundles hold the same values as the reports made one by one."""

from __future__ import annotations

import json
import os

from creditlens.plans import exposure, loanbook
from creditlens.sources.tables import read_table


def _values(bundle, report, key):
    rows = bundle.where(bundle["report"] == report).collect()
    return {(json.loads(r["key"])[key], r["measure"]): r["value"] for r in rows}


def _single(table, key):
    return {(r[key], c): None if r[c] is None else float(r[c]) for r in table.collect() for c in table.columns if c != key}


def test_monthly_bundle_equals_single_reports(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    bundle = exposure.run_monthly_portfolio_report(spark, root).persist()
    assert _values(bundle, "monthly_balance", "month") == _single(loanbook.run_monthly_balance(spark, root), "month")
    assert _values(bundle, "orders_by_month", "month") == _single(exposure.run_orders_by_month(spark, root), "month")
    bundle.unpersist()


def test_loan_bundle_balances_its_own_flows(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    bundle = loanbook.run_loan_book_bundle(spark, root).persist()
    tables = loanbook.loan_book_bundle(
        read_table(spark, root, "bank_loans"), read_table(spark, root, "bank_repayments"), loanbook.BUNDLE_PRODUCT,
        loanbook.BUNDLE_START, loanbook.BUNDLE_END, loanbook.BUNDLE_END)
    assert len(tables) == 8
    assert {r[0] for r in bundle.select("report").distinct().collect()} == {
        name for name, table in tables.items() if not table.isEmpty()}
    lent, balance = _values(bundle, "disbursements", "month"), _values(bundle, "balance", "month")
    shared = [m for m, measure in lent if measure == "amount" and (m, "lent") in balance]
    assert shared and all(lent[m, "amount"] == balance[m, "lent"] for m in shared)
    bundle.unpersist()
