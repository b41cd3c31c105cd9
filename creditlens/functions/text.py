"""Text cleaning for company names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker of test accounts in company names ("test").
TEST_MARKER = "测试"

# Unicode white space: ASCII and Unicode separators (incl. the ideographic space),
# tabs, line breaks and the information separators Python's str.strip() also removes.
_WS = r"[\s\p{Z}\u0085\u001c-\u001f]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def clean_name(c) -> Column:
    """Trim white space, then strip the characters '-' and 'P' from both ends.

    Characters, not a suffix: 'PEPSI-P' becomes 'EPSI'.  This is the matching key the
    company profiles have always used.
    """
    return F.regexp_replace(strip_whitespace(c), r"^[-P]+|[-P]+$", "")


def has_test_marker(c) -> Column:
    """True when the name contains the test-account marker; null names give false."""
    return F.coalesce(F.instr(_col(c), TEST_MARKER) > 0, F.lit(False))
