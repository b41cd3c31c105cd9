"""Linking borrowers, credit grants, companies and orders, and the audits between them.

All links are equi-joins on ids.  Every side is reduced to the distinct keys it
contributes before joining, so a borrower with many loans or a company with many
orders never multiplies rows on the other side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.merchants import order_lines


def credited_companies(grants: DataFrame, companies: DataFrame) -> DataFrame:
    """Every grant row with its company's city and certificate (null when unknown)."""
    c = companies.select("company_id", "city_name", "certificate_num")
    return grants.select("company_id", "id_no", "credit_limit", "audit_time").join(c, "company_id", "left")


def borrower_companies(loans: DataFrame, grants: DataFrame, companies: DataFrame) -> DataFrame:
    """Each distinct borrower, through its grants, to distinct companies; borrowers without grant kept."""
    borrowers = loans.select("id_no").distinct()
    links = grants.select("id_no", "company_id").distinct()
    return (borrowers.join(links, "id_no", "left")
                     .join(companies.select("company_id", "city_name"), "company_id", "left")
                     .select("id_no", "company_id", "city_name"))


def customer_master(loans: DataFrame, grants: DataFrame, companies: DataFrame) -> DataFrame:
    """Full outer link of borrowers, grants and companies with presence flags."""
    b = loans.select("id_no").distinct().withColumn("_loan", F.lit(True))
    g = grants.select("company_id", "id_no").distinct().withColumn("_grant", F.lit(True))
    c = companies.select("company_id").distinct().withColumn("_company", F.lit(True))
    bg = b.join(g, "id_no", "full")
    out = bg.join(c, "company_id", "full")
    return out.select("id_no", "company_id",
                      F.coalesce("_loan", F.lit(False)).alias("has_loan"),
                      F.coalesce("_grant", F.lit(False)).alias("has_grant"),
                      F.coalesce("_company", F.lit(False)).alias("has_company"))


def borrowing_companies(grants: DataFrame, loans: DataFrame) -> DataFrame:
    """company_id of grants whose borrower id appears in the loan file."""
    return grants.join(loans.select("id_no").distinct(), "id_no", "left_semi").select("company_id").distinct()


def borrower_orders(lines: DataFrame, grants: DataFrame, loans: DataFrame) -> DataFrame:
    """Orders of borrowing companies: earliest time, amount over distinct lines, line count.

    An order is formed from all its lines, also those that lack the buyer.
    """
    rows = order_lines(lines, "company_id", "order_time", "pay_amt")
    whole = rows.groupBy("order_id").agg(
        F.max("company_id").alias("company_id"), F.min("order_time").alias("order_time"),
        F.sum("pay_amt").cast("double").alias("amount"), F.count("*").alias("lines"))
    return whole.join(borrowing_companies(grants, loans), "company_id", "left_semi").select(
        "order_id", "company_id", "order_time", "amount", "lines")


def audit_zero_limit(grants: DataFrame, loans: DataFrame) -> DataFrame:
    """Borrowers who took loans although a grant gives them a zero limit."""
    counts = loans.groupBy("id_no").agg(F.count("*").alias("loans"))
    zero = grants.where(F.col("credit_limit") == 0).select("id_no", "company_id").distinct()
    return zero.join(counts, "id_no")


def audit_unlisted_loans(loans: DataFrame, grants: DataFrame) -> DataFrame:
    """Loans whose borrower has no grant with a non-null limit."""
    listed = grants.where(F.col("credit_limit").isNotNull()).select("id_no").distinct()
    return loans.join(listed, "id_no", "left_anti").select("due_no", "id_no", "loan_amount", "loan_date")


def audit_missing_company(loans: DataFrame, grants: DataFrame, merchants: DataFrame) -> DataFrame:
    """(borrower, company) links whose company has no company record."""
    links = grants.select("id_no", "company_id").distinct()
    borrowed = links.join(loans.select("id_no").distinct(), "id_no", "left_semi")
    return borrowed.join(merchants.select("company_id").distinct(), "company_id", "left_anti").select(
        "id_no", "company_id")
