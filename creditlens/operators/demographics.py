"""Borrower and owner demographics from identity numbers, joined to repayments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.bins import BORROWER_AGE
from creditlens.functions.identity import age_in_years, birth_date_from_id, gender_from_id
from creditlens.functions.numeric import safe_divide, to_double
from creditlens.operators.loans import COMPENSATION_SOURCE, NORMAL_SOURCE
from creditlens.operators.tabulate import binned_distribution, with_scalars, with_shares


def id_demographics(merchants: DataFrame, as_of) -> DataFrame:
    """Birth date, gender and age of each distinct owner id."""
    ids = merchants.select("legal_person_id").where(F.col("legal_person_id").isNotNull()).distinct()
    birth = birth_date_from_id("legal_person_id")
    return ids.select("legal_person_id", birth.alias("birth_date"), gender_from_id("legal_person_id").alias("gender"),
                      age_in_years(birth, as_of).alias("age"))


def counted_repayments(repayments: DataFrame) -> DataFrame:
    """Distinct repayments from normal payers or the guarantor (sources 1 and 3)."""
    return repayments.distinct().where(F.col("repay_source").isin(NORMAL_SOURCE, COMPENSATION_SOURCE))


def repayments_by_gender(repayments: DataFrame) -> DataFrame:
    """Payments per borrower gender and source, with each gender's share of all payments."""
    r = counted_repayments(repayments).withColumn("gender", gender_from_id("id_no")).where(F.col("gender").isNotNull())
    g = r.groupBy("gender", "repay_source").agg(F.count("*").alias("payments"))
    w_gender = Window.partitionBy("gender")
    total = r.agg(F.count("*").alias("_all"))
    return with_scalars(g, total).select(
        "gender", "repay_source", "payments",
        (F.sum("payments").over(w_gender) / F.col("_all")).alias("share"))


def _aged(repayments: DataFrame, as_of) -> DataFrame:
    r = counted_repayments(repayments)
    return r.withColumn("age", age_in_years(birth_date_from_id("id_no"), as_of)).where(F.col("age").isNotNull())


def age_pareto(repayments: DataFrame, as_of, threshold: float = 0.8) -> DataFrame:
    """Principal by whole age with cumulative share, and the youngest age past the threshold."""
    g = _aged(repayments, as_of).groupBy("age").agg(to_double(F.sum("capital")).alias("principal"))
    # One row per age: the ordered window's single partition is bounded by human ages.
    w = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = g.withColumn("cumulative", F.sum("principal").over(w))
    total = g.agg(F.sum("principal").alias("_t"))
    out = with_scalars(cum, total).withColumn("cumulative_share", safe_divide("cumulative", "_t"))
    thr = out.where(F.col("cumulative_share") > threshold).agg(F.min("age").alias("threshold_age"))
    return with_scalars(out, thr).select(
        F.col("age").cast("int"), "principal", "cumulative", "cumulative_share", F.col("threshold_age").cast("int"))


def age_band_risk(repayments: DataFrame, as_of) -> DataFrame:
    """Per borrower age band: principal, normal and compensated payments, shares, compensation rate."""
    aged = _aged(repayments, as_of).withColumn("_age", F.col("age").cast("double"))
    d = binned_distribution(aged, "_age", BORROWER_AGE, "left", [
        to_double(F.sum("capital")).alias("principal"),
        F.count_if(F.col("repay_source") == NORMAL_SOURCE).alias("normal"),
        F.count_if(F.col("repay_source") == COMPENSATION_SOURCE).alias("compensated")], as_int=True)
    d = with_shares(d, "principal", "share", "cumulative_share", ["bin_lo"])
    return d.select("bin_lo", "bin_hi", F.col("principal").cast("double"), F.col("normal").cast("long"),
                    F.col("compensated").cast("long"), "share", "cumulative_share",
                    safe_divide("compensated", F.col("normal") + F.col("compensated")).alias("compensation_rate"))
