"""Credit policy: grade bands, weights and rules.

Policy tables are small, fixed configuration (a handful of rows that do not grow
with the data).  They are parsed with Spark, then read once into Python values so
that every threshold becomes a literal: Catalyst folds them, and filters built from
them (such as the look-back date) reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPARATORS = ("<=", ">=", "==", "!=", "<", ">")


def band_parts(band) -> Column:
    """Parse interval text such as '(45，60]' into lo, hi, lo_closed, hi_closed.

    Full-width brackets and commas are accepted; round brackets are open ends and
    square ones closed.  Malformed text gives null bounds.
    """
    b = F.col(band) if isinstance(band, str) else band
    norm = F.translate(F.trim(b), "（）［］，", "()[],")
    pattern = r"^\s*([\(\[])\s*(-?\d+)\s*,\s*(-?\d+)\s*([\)\]])\s*$"
    ok = norm.rlike(pattern)
    return F.struct(
        F.when(ok, F.regexp_extract(norm, pattern, 2).cast("double")).alias("lo"),
        F.when(ok, F.regexp_extract(norm, pattern, 3).cast("double")).alias("hi"),
        F.when(ok, F.regexp_extract(norm, pattern, 1) == "[").alias("lo_closed"),
        F.when(ok, F.regexp_extract(norm, pattern, 4) == "]").alias("hi_closed"),
    )


@dataclass(frozen=True)
class Band:
    grade: str
    lo: float | None
    hi: float | None
    lo_closed: bool | None
    hi_closed: bool | None
    ceiling: object
    result: str
    priority: int

    def contains(self, score: Column) -> Column:
        if self.lo is None or self.hi is None:
            return F.lit(False)
        low = score >= F.lit(self.lo) if self.lo_closed else score > F.lit(self.lo)
        high = score <= F.lit(self.hi) if self.hi_closed else score < F.lit(self.hi)
        return low & high


def load_bands(bands: DataFrame) -> list[Band]:
    """Read the grade band table into bands ordered by priority, then grade."""
    parsed = bands.select("grade", band_parts("band").alias("p"), "ceiling", "result", "priority")
    rows = parsed.collect()
    out = [Band(r.grade, r.p.lo, r.p.hi, r.p.lo_closed, r.p.hi_closed, r.ceiling,
                r.result, r.priority) for r in rows]
    return sorted(out, key=lambda b: (b.priority, b.grade))


@dataclass(frozen=True)
class Weight:
    name: str
    weight: float
    direction: str


def load_weights(weights: DataFrame) -> list[Weight]:
    """Read the score weight table (indicator name, weight, direction)."""
    rows = weights.select("index_name", "index_weight", "index_direction").collect()
    return [Weight(r.index_name, float(r.index_weight), r.index_direction) for r in rows]


def parse_credit_rules(rules: DataFrame) -> DataFrame:
    """Type every rule: as-of flag and date, integer rules, and comparisons.

    One row per rule_id with flag_value, date_value, comparator, number_value and
    valid.  Text that fits none of the forms gives nulls and valid = false.
    """
    d = F.trim(F.col("rule_def"))
    rid = F.col("rule_id")
    date_re = r"^(True|False)\|(\d{4}-\d{1,2}-\d{1,2})$"
    int_re = r"^-?\d+$"
    cmp_re = r"^(<=|>=|==|!=|<|>)\s*(-?\d+(?:\.\d+)?)$"
    is_date_rule = rid == "DateLimit"
    is_int_rule = rid.isin("BuyOrderYear", "SaleOrderYear", "BuyRules", "SaleRules")
    is_cmp_rule = rid.isin("BuyMonthAmount", "SaleMonthAmount", "SaleBuyAmountRatio")
    date_value = F.try_to_timestamp(F.regexp_extract(d, date_re, 2), F.lit("yyyy-M-d")).cast("date")
    date_ok = is_date_rule & d.rlike(date_re) & date_value.isNotNull()
    int_ok = is_int_rule & d.rlike(int_re)
    cmp_ok = is_cmp_rule & d.rlike(cmp_re)
    return rules.select(
        rid.alias("rule_id"),
        F.when(date_ok, F.regexp_extract(d, date_re, 1)).alias("flag_value"),
        F.when(date_ok, date_value).alias("date_value"),
        F.when(cmp_ok, F.regexp_extract(d, cmp_re, 1)).alias("comparator"),
        F.when(int_ok, d.cast("double"))
         .when(cmp_ok, F.regexp_extract(d, cmp_re, 2).cast("double")).alias("number_value"),
        F.coalesce(date_ok | int_ok | cmp_ok, F.lit(False)).alias("valid"),
    )


@dataclass(frozen=True)
class Comparison:
    op: str
    number: float

    def test(self, value: Column) -> Column:
        n = F.lit(self.number)
        return {
            "<": value < n, "<=": value <= n, ">": value > n, ">=": value >= n,
            "==": value == n, "!=": value != n,
        }[self.op]

    @property
    def text(self) -> str:
        num = int(self.number) if float(self.number).is_integer() else self.number
        return f"{self.op}{num}"


@dataclass(frozen=True)
class CreditRules:
    as_of: dt.date
    buy_years: int
    sale_years: int
    buy_multiple: int
    sale_multiple: int
    buy_amount: Comparison
    sale_amount: Comparison
    ratio: Comparison


# The fixed approval rule: two-year look-backs, limits of three months' trade, positive
# monthly purchases and sales, purchases under twice sales.
DEFAULT_RULES = dict(buy_years=2, sale_years=2, buy_multiple=3, sale_multiple=3,
                     buy_amount=Comparison(">", 0.0), sale_amount=Comparison(">", 0.0),
                     ratio=Comparison("<", 2.0))


def load_credit_rules(rules: DataFrame, default_as_of: dt.date) -> CreditRules:
    """Read the rule table into typed values.

    DateLimit 'True|date' fixes the as-of date; with 'False|date' it is `default_as_of`.
    A rule that is missing or malformed stops the job and is named, since a decision must
    not rest on a value that nobody set.
    """
    ids = ("DateLimit", "BuyOrderYear", "SaleOrderYear", "BuyRules", "SaleRules", "BuyMonthAmount",
           "SaleMonthAmount", "SaleBuyAmountRatio")
    vals = {r.rule_id: r for r in parse_credit_rules(rules.where(F.col("rule_id").isin(*ids))).collect() if r.valid}
    unset = [i for i in ids if i not in vals]
    if unset:
        raise ValueError(f"credit rules missing or malformed: {', '.join(unset)}")

    def compare(rule_id: str) -> Comparison:
        return Comparison(vals[rule_id].comparator, float(vals[rule_id].number_value))

    return CreditRules(
        as_of=vals["DateLimit"].date_value if vals["DateLimit"].flag_value == "True" else default_as_of,
        buy_years=int(vals["BuyOrderYear"].number_value), sale_years=int(vals["SaleOrderYear"].number_value),
        buy_multiple=int(vals["BuyRules"].number_value), sale_multiple=int(vals["SaleRules"].number_value),
        buy_amount=compare("BuyMonthAmount"), sale_amount=compare("SaleMonthAmount"),
        ratio=compare("SaleBuyAmountRatio"))
