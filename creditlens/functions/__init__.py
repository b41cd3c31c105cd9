"""Column expressions shared by every operator (all JVM-side, no Python UDFs)."""

from creditlens.functions.numeric import round_even, safe_divide, to_double
from creditlens.functions.dates import (
    elapsed_days, floor_days, day_diff, month_key, parse_timestamps, week_bucket,
    month_bucket, TIMESTAMP_FORMATS,
)
from creditlens.functions.text import clean_name, strip_whitespace, has_test_marker, TEST_MARKER
from creditlens.functions.identity import birth_date_from_id, gender_from_id, age_in_years

__all__ = [
    "round_even", "safe_divide", "to_double", "elapsed_days", "floor_days", "day_diff",
    "month_key", "parse_timestamps", "week_bucket", "month_bucket", "TIMESTAMP_FORMATS",
    "clean_name", "strip_whitespace", "has_test_marker", "TEST_MARKER",
    "birth_date_from_id", "gender_from_id", "age_in_years",
]
