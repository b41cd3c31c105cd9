"""Demographics read from 18-character identity numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def birth_date_from_id(c) -> Column:
    """Characters 7-14 read as yyyyMMdd; null when they are not a valid date."""
    part = F.substring(_col(c), 7, 8)
    return F.when(part.rlike("^[0-9]{8}$"), F.try_to_timestamp(part, F.lit("yyyyMMdd"))).cast("date")


def gender_from_id(c) -> Column:
    """'male' when character 17 is an odd digit, 'female' when even, else null."""
    ch = F.substring(_col(c), 17, 1)
    digit = F.when(ch.rlike("^[0-9]$"), ch.cast("int"))
    return F.when(digit % 2 == 1, F.lit("male")).when(digit % 2 == 0, F.lit("female"))


def age_in_years(birth, as_of: dt.date | str) -> Column:
    """Whole years as floor(days / 365) up to as_of."""
    days = F.datediff(F.lit(as_of).cast("date"), _col(birth))
    return F.floor(days / F.lit(365)).cast("int")
