"""Uneven bin edges for distributions, and the CASE expression that assigns them.

Edge lists are written as runs `(start, stop, step)` plus single values, with exact
decimal steps so that 1.6 is 1.6 and not 1.5999999999999999.  `None` as the last
edge is an open upper end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = None


def edges(*parts) -> list:
    """Expand runs `(start, stop, step)` (stop included) and single values into edges."""
    out: list = []
    for part in parts:
        if isinstance(part, tuple):
            start, stop, step = (Decimal(str(p)) for p in part)
            v = start
            while v <= stop:
                out.append(float(v))
                v += step
        elif part is INF:
            out.append(INF)
        else:
            out.append(float(Decimal(str(part))))
    return out


# Days to repay a loan (left-closed).
REPAY_DAYS = edges((0, 55, 5), (60, 110, 10), (120, 165, 15), (180, 360, 30), 540, 720, INF)
# Company age in years (left-closed).
COMPANY_AGE_YEARS = edges((0, 4.5, 0.5), (5, 10, 1), 15, 20, INF)
# Owner age in years (left-closed).
OWNER_AGE_YEARS = edges(18, (20, 75, 5), INF)
# Monthly order amount of a merchant (right-closed).
MONTHLY_AMOUNT = edges((0, 9000, 1000), (10000, 18000, 2000), (20000, 100000, 5000), 150000, INF)
# Amount of one order (right-closed).
ORDER_AMOUNT = edges((0, 1900, 100), (2000, 9000, 1000), (10000, 40000, 10000), (50000, 200000, 50000), INF)
# Repayment-term statistics in days (right-closed).
TERM_STAT_DAYS = edges((0, 95, 5), (100, 300, 10), INF)
# Order-gap statistics in days (right-closed).
ORDER_GAP_DAYS = edges((0, 45, 5), (50, 100, 10), INF)
# Turnover or borrowing against limit ratios (right-closed).
EXPOSURE_RATIO = edges((0, 1.1, 0.1), (1.2, 1.8, 0.2), (2, 4.5, 0.5), (5, 10, 1), INF)
# Borrower age bands (left-closed, bounded).
BORROWER_AGE = edges(17, (24, 72, 6), 80)


def bin_pairs(edge_list: list) -> list[tuple[float, float | None]]:
    """Consecutive (lo, hi) pairs; hi is None for the open top bin."""
    return list(zip(edge_list[:-1], edge_list[1:]))


def assign_bin(value, edge_list: list, closed: str = "left") -> Column:
    """Lower edge of the bin holding `value`, or null when it falls outside every bin.

    closed='left' gives [lo, hi), closed='right' gives (lo, hi]; the open top bin has
    no upper test.
    """
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for lo, hi in bin_pairs(edge_list):
        if closed == "left":
            cond = v >= F.lit(lo)
            if hi is not None:
                cond = cond & (v < F.lit(hi))
        else:
            cond = v > F.lit(lo)
            if hi is not None:
                cond = cond & (v <= F.lit(hi))
        expr = F.when(cond, F.lit(lo)) if expr is None else expr.when(cond, F.lit(lo))
    return expr.otherwise(F.lit(None).cast("double"))
