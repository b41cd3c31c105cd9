"""Compare a Spark result with a DuckDB result as bags of rows, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("trade_lines", "credit_applications", "merchants", "credit_grants", "bank_loans", "bank_repayments",
          "finance_requests", "label_docs", "label_tasks", "score_weights", "grade_bands", "credit_rules")


def duckdb_connection(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (Decimal, int)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.4f}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare_rows(spark_rows, duck_rows, columns):
    """Return a list of mismatch descriptions (empty when the bags agree)."""
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(s) != len(d):
        problems.append(f"row counts differ: spark {len(s)} vs sql {len(d)}")
    for i, (a, b) in enumerate(zip(s, d)):
        if not _close(a, b):
            diffs = [(c, x, y) for c, x, y in zip(columns, a, b) if not _close(x, y)]
            problems.append(f"row {i}: {diffs[:4]}")
            if len(problems) > 5:
                break
    return problems


def compare_query(spark, con, df, sql):
    cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck_rows = rel.fetchall()
    if [c.lower() for c in duck_cols] != [c.lower() for c in cols]:
        idx = {c.lower(): i for i, c in enumerate(duck_cols)}
        missing = [c for c in cols if c.lower() not in idx]
        if missing:
            return [f"columns differ: spark {cols} vs sql {duck_cols}"]
        duck_rows = [tuple(r[idx[c.lower()]] for c in cols) for r in duck_rows]
    return compare_rows(spark_rows, duck_rows, cols)
