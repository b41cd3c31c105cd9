"""Typed literals that do not depend on the session or machine time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp_ntz literal (zone-less wall-clock time)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    """A date literal."""
    text = value.isoformat() if isinstance(value, dt.date) else value
    return F.lit(text).cast("date")


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Midnight of a date, or the timestamp itself."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def years_before(value: dt.datetime, years: int) -> dt.datetime:
    """The same wall-clock time `years` calendar years earlier (Feb 29 falls to Feb 28)."""
    try:
        return value.replace(year=value.year - years)
    except ValueError:
        return value.replace(year=value.year - years, day=28)
