"""Time arithmetic and parsing.

Durations are measured in microseconds and reduced to days, so that a receipt one
hour before dispatch is -1/24 of a day (and -1 whole day when floored), where
`datediff` would say 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0

# Accepted registration and order time layouts, tried in this order; single letters
# take one or two digits, and the +08:00 suffix is matched as text, never applied.
TIMESTAMP_FORMATS = (
    "yyyy-M-d",
    "yyyy-M-d H:m:s",
    "yyyyMMddHHmmss",
    "yyyyMMdd",
    "yyyy/M/d",
    "yyyy/M/d H:m",
    "yyyy/M/d H:m:s",
    "yyyy-M-d H:m",
    "yyyy-M-d'T'H:m:s'.000+08:00'",
    "M/d/yyyy H:m:s",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start, end) -> Column:
    """Fractional days from start to end (timestamps), null if either is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_DAY)


def floor_days(start, end) -> Column:
    """Whole days from start to end, floored: minus one hour is -1."""
    return F.floor(elapsed_days(start, end)).cast("int")


def day_diff(start, end) -> Column:
    """Whole days between two dates (end - start)."""
    return F.datediff(_col(end), _col(start))


def month_key(c) -> Column:
    """Calendar month as yyyy-MM text."""
    return F.date_format(_col(c), "yyyy-MM")


def week_bucket(c) -> Column:
    """Calendar year paired with ISO week number, as one integer year * 100 + week.

    The calendar year is kept on purpose: 2019-12-30 lands in (2019, 1) with
    2019-01-02, which is how the weekly activity indicator has always been bucketed.
    """
    c = _col(c)
    return F.year(c) * 100 + F.weekofyear(c)


def month_bucket(c) -> Column:
    """Calendar (year, month) as one integer year * 100 + month."""
    c = _col(c)
    return F.year(c) * 100 + F.month(c)


def parse_timestamps(c, formats=TIMESTAMP_FORMATS) -> Column:
    """Parse trimmed text with the first layout that matches the whole text, else null."""
    # Empty text matches no layout, so it needs no separate test.
    text = F.trim(_col(c))
    parsed = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*parsed).cast("timestamp_ntz")
