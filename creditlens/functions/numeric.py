"""Numeric helpers: half-to-even rounding and division that yields null, not errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_double(col) -> Column:
    """Cast to double (money is summed as decimal first, then reported as double)."""
    return F.col(col).cast("double") if isinstance(col, str) else col.cast("double")


def round_even(col, digits: int) -> Column:
    """Round a double to `digits` decimals, ties to even, the way NumPy and DuckDB do.

    `rint(x * 10^d) / 10^d` rounds the binary value; Spark's `bround` instead rounds the
    shortest decimal text of the double, which disagrees on many two-decimal ties.
    """
    c = to_double(col)
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_divide(num, den) -> Column:
    """num / den as double, null when den is 0 or null (pandas would give inf or NaN)."""
    return F.try_divide(to_double(num), to_double(den))


def exact_ratio(num, den, digits: int) -> Column:
    """num / den rounded half-to-even in exact decimal arithmetic, as a double.

    For money sums and counts the quotient of two exact numbers can be an exact
    tie (2308.49 / 2 = 1154.245); rounding its nearest double would break the tie
    by binary noise, so the division and the rounding stay in decimals.
    Null when den is 0 or null.
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    # decimal(38,18) / decimal(20,0) keeps 18 digits of the quotient, so no false tie
    # appears before the final rounding.
    q = F.try_divide(n.cast("decimal(38,18)"), d.cast("decimal(20,0)"))
    return F.bround(q, digits).cast("double")
