"""Merchant, order and exposure reports.

Most reports work on orders, not lines: `orders()` collapses distinct lines to one
row per order_id with a partial aggregation, after which every report is a small
aggregate.  Credit exposure compares order turnover and borrowing with the active
whitelist through equi-joins on company or borrower id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.bins import (
    COMPANY_AGE_YEARS, EXPOSURE_RATIO, MONTHLY_AMOUNT, ORDER_AMOUNT, ORDER_GAP_DAYS, OWNER_AGE_YEARS,
    assign_bin,
)
from creditlens.functions.dates import floor_days, month_key
from creditlens.functions.identity import age_in_years, birth_date_from_id
from creditlens.functions.literals import as_datetime, ts_lit
from creditlens.functions.numeric import exact_ratio, round_even, safe_divide, to_double
from creditlens.operators.tabulate import (
    TOTAL_LABEL, binned_distribution, summary_with_total, top_k, with_scalars, with_shares)


def order_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """`columns` of each order line once; rows with the same order_id and line_no are copies."""
    return lines.select("order_id", "line_no", *columns).dropDuplicates(["order_id", "line_no"])


def orders(lines: DataFrame) -> DataFrame:
    """One row per order with a buyer: merchant, earliest time and amount over distinct lines.

    Orders whose lines all lack a buyer id are left out.
    """
    return (order_lines(lines, "company_id", "order_time", "pay_amt").groupBy("order_id")
                 .agg(F.max("company_id").alias("company_id"), F.min("order_time").alias("order_time"),
                      F.sum("pay_amt").alias("amount"))
                 .where(F.col("company_id").isNotNull()))


def order_summary(order_rows: DataFrame) -> DataFrame:
    """One row: merchants, orders, total, mean per order and per merchant (2 dp), largest."""
    g = order_rows.agg(F.count_distinct("company_id").alias("merchants"), F.count("*").alias("orders"),
                       F.sum("amount").alias("total"), F.max("amount").alias("largest"))
    return g.select("merchants", "orders", to_double("total").alias("total"),
                    exact_ratio("total", "orders", 2).alias("per_order"),
                    exact_ratio("total", "merchants", 2).alias("per_merchant"), to_double("largest").alias("largest"))


def merchant_month_matrix(lines: DataFrame) -> DataFrame:
    """Merchant x month: ordered, discount, paid amounts and orders, with all margins (cube)."""
    rows = order_lines(lines, "company_id", "order_time", "unit_price", "order_num", "discount_amt", "pay_amt").where(
        F.col("company_id").isNotNull() & F.col("order_time").isNotNull())
    # An order is marked on one line for each merchant, month and pair of them that it occurs in, so that
    # distinct orders become sums over cells, and no set of order numbers is held in memory.
    rows = rows.select("order_id", "company_id", month_key("order_time").alias("month"), "discount_amt", "pay_amt",
                       (F.col("unit_price") * F.col("order_num")).alias("ordered")).repartition("order_id")
    order = Window.partitionBy("order_id")
    by_merchant, by_month = order.orderBy("company_id", "month"), order.orderBy("month")
    same_merchant = F.lag("company_id").over(by_merchant).eqNullSafe(F.col("company_id"))
    marks = {"in_all": F.row_number().over(by_merchant) == 1, "in_merchant": ~same_merchant,
             "in_cell": ~(same_merchant & F.lag("month").over(by_merchant).eqNullSafe(F.col("month"))),
             "in_month": ~F.lag("month").over(by_month).eqNullSafe(F.col("month"))}
    amounts = {"ordered": "ordered", "discount": "discount_amt", "paid": "pay_amt"}
    cells = rows.withColumns(marks).groupBy("company_id", "month").agg(
        *[F.sum(c).alias(name) for name, c in amounts.items()],
        *[F.count(F.when(F.col(mark), F.col("order_id"))).alias(mark) for mark in marks])
    all_merchants, all_months = F.grouping("company_id") == 1, F.grouping("month") == 1
    return cells.cube("company_id", "month").agg(
        *[to_double(F.sum(c)).alias(c) for c in amounts],
        F.when(all_merchants & all_months, F.sum("in_all")).when(all_merchants, F.sum("in_month"))
        .when(all_months, F.sum("in_merchant")).otherwise(F.sum("in_cell")).alias("orders"))


def merchant_ranking(order_rows: DataFrame, k: int = 20, by: str = "amount") -> DataFrame:
    """Top k merchants by order amount (or mean order), with orders, mean and share."""
    per = order_rows.groupBy("company_id").agg(F.sum("amount").alias("amount"), F.count("*").alias("orders"))
    total = order_rows.agg(F.sum("amount").alias("_all"))
    per = with_scalars(per, total).select(
        "company_id", to_double("amount").alias("amount"), "orders",
        exact_ratio("amount", "orders", 2).alias("mean_order"), safe_divide("amount", "_all").alias("share"))
    # A top-k report: Spark keeps k rows per task and merges them, never sorting everything.
    top = top_k(per, [F.col(by).desc_nulls_last(), F.col("company_id")], k)
    w = Window.orderBy(F.col(by).desc_nulls_last(), F.col("company_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "company_id", "amount", "orders",
                      "mean_order", "share")


def orders_by_month(order_rows: DataFrame) -> DataFrame:
    """Per order month and in total: merchants, orders, amount, means (2 dp) and share."""
    timed = order_rows.where(F.col("order_time").isNotNull())
    g = summary_with_total(timed, month_key("order_time"), [
        F.count_distinct("company_id").alias("merchants"), F.count_distinct("order_id").alias("orders"),
        F.sum("amount").alias("amount")])
    return _with_means_and_share(g, "month", F.col("month") == TOTAL_LABEL)


def _with_means_and_share(g: DataFrame, key: str, is_total) -> DataFrame:
    total = g.where(is_total).select(F.col("amount").alias("_all"))
    return with_scalars(g, total).select(
        key, "merchants", "orders", to_double("amount").alias("amount"),
        exact_ratio("amount", "merchants", 2).alias("per_merchant"),
        exact_ratio("amount", "orders", 2).alias("per_order"),
        safe_divide("amount", "_all").alias("share"))


def orders_by_region(order_rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Per merchant city and in total (city null): merchants, orders, amount, means and share."""
    # Orders are reduced to one row per merchant before meeting the company table, so a
    # merchant with a large share of all orders is combined map-side, not joined order by order.
    # Each order has one merchant and each merchant one city, so the sums are exact.
    per_merchant = order_rows.groupBy("company_id").agg(F.count("order_id").alias("_orders"),
                                                       F.sum("amount").alias("_amount"))
    j = per_merchant.join(companies.select("company_id", "city_name"), "company_id").where(
        F.col("city_name").isNotNull())
    g = summary_with_total(j, "city_name", [
        F.count("company_id").alias("merchants"), F.sum("_orders").alias("orders"),
        F.sum("_amount").alias("amount")], key_name="city_name", total_label=None)
    return _with_means_and_share(g, "city_name", F.col("city_name").isNull())


def merchant_run_rate(order_rows: DataFrame, as_of, period_days: int = 365) -> DataFrame:
    """Monthly order count and amount over the last period, scaled by tenure in that period.

    Orders of any status count from `period_days` before as_of on, later ones included.  tenure =
    whole days from the first of them to as_of, plus one; a merchant whose first order comes later
    has a tenure of 0 or less and no rates.
    """
    anchor = as_datetime(as_of)
    kept = order_rows.where(F.col("order_time") >= ts_lit(anchor - dt.timedelta(days=period_days)))
    g = kept.groupBy("company_id").agg(F.min("order_time").alias("_first"), F.count("*").alias("orders"),
                                       F.sum("amount").alias("amount"))
    tenure = (floor_days(F.col("_first"), ts_lit(anchor)) + 1).cast("int")
    amount, days = to_double("amount"), F.when(tenure > 0, tenure)
    return g.select("company_id", tenure.alias("tenure"), "orders", amount.alias("amount"),
                    (F.col("orders") / days * 30).alias("monthly_orders"),
                    (amount / days * 30).alias("monthly_amount"))


def run_rate_distribution(run_rate: DataFrame) -> DataFrame:
    """Merchants per right-closed band of monthly order amount, with share and cumulative share."""
    d = binned_distribution(run_rate, "monthly_amount", MONTHLY_AMOUNT, "right",
                            [F.count("*").alias("merchants")])
    return with_shares(d, "merchants", "share", "cumulative_share", ["bin_lo"]).select(
        "bin_lo", "bin_hi", F.col("merchants").cast("long"), "share", "cumulative_share")


def order_size_distribution(order_rows: DataFrame) -> DataFrame:
    """Merchants and orders per right-closed band of order amount, order share and cumulative."""
    d = binned_distribution(order_rows, "amount", ORDER_AMOUNT, "right", [
        F.count_distinct("company_id").alias("merchants"), F.count("*").alias("orders")])
    return with_shares(d, "orders", "share", "cumulative_share", ["bin_lo"]).select(
        "bin_lo", "bin_hi", F.col("merchants").cast("long"), F.col("orders").cast("long"), "share",
        "cumulative_share")


def product_ranking(lines: DataFrame) -> DataFrame:
    """Per product: value, distinct orders and merchants, with shares (4 dp).

    Order and merchant shares divide by the sum of the per-product counts, so a
    multi-product order counts once per product.
    """
    rows = order_lines(lines, "product_id", "company_id", "order_num", "unit_price")
    per = rows.groupBy("product_id").agg(
        to_double(F.sum(F.col("order_num") * F.col("unit_price"))).alias("value"),
        F.count_distinct("order_id").alias("orders"), F.count_distinct("company_id").alias("merchants"))
    tot = per.agg(F.sum("value").alias("_v"), F.sum("orders").alias("_o"), F.sum("merchants").alias("_m"))
    return with_scalars(per, tot).select(
        "product_id", "value", "orders", "merchants",
        round_even(safe_divide("value", "_v"), 4).alias("value_share"),
        round_even(safe_divide("orders", "_o"), 4).alias("order_share"),
        round_even(safe_divide("merchants", "_m"), 4).alias("merchant_share"))


def order_legs(lines: DataFrame) -> DataFrame:
    """Per order: buyer, placed, sent and received (earliest of its lines)."""
    return lines.groupBy("order_id").agg(
        F.max("company_id").alias("company_id"), F.min("order_time").alias("placed"),
        F.min("send_time").alias("sent"), F.min("receive_time").alias("received"))


LEGS = (("order_receive", "placed", "received"), ("order_send", "placed", "sent"),
        ("send_receive", "sent", "received"))


def lead_time_distribution(lines: DataFrame) -> DataFrame:
    """Orders and share per whole day for each leg (floored: minus one hour is -1)."""
    legs = order_legs(lines)
    long = legs.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("leg"), floor_days(F.col(a), F.col(b)).alias("days"))
        for name, a, b in LEGS]))).where(F.col("days").isNotNull())
    counts = long.groupBy("leg", "days").agg(F.count("*").alias("orders"))
    w = Window.partitionBy("leg")
    return counts.select("leg", "days", "orders",
                         (F.col("orders") / F.sum("orders").over(w)).alias("share"))


def delivery_anomalies(lines: DataFrame) -> DataFrame:
    """Orders received before they were dispatched (floored send -> receive days below 0)."""
    legs = order_legs(lines)
    days = floor_days(F.col("sent"), F.col("received"))
    return legs.where(days < 0).select("order_id", "company_id", "sent", "received", days.alias("days"))


def turnover_to_limit(run_rate: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Monthly and annual turnover over credit limit per credited merchant, with ratio band."""
    j = run_rate.join(whitelist.where(F.col("credit_limit") > 0).select("company_id", "credit_limit"),
                      "company_id")
    monthly = safe_divide("monthly_amount", "credit_limit")
    return j.select("company_id", monthly.alias("monthly_ratio"), (monthly * 12).alias("annual_ratio")).select(
        "*", assign_bin("annual_ratio", EXPOSURE_RATIO, "right").alias("bin_lo"))


def turnover_to_borrowing(borrowing: DataFrame, whitelist: DataFrame, run_rate: DataFrame) -> DataFrame:
    """Annual order turnover over annual borrowing per borrower, band and a flag above 10."""
    j = (borrowing.join(whitelist.select("id_no", "company_id"), "id_no")
                  .join(run_rate.select("company_id", "monthly_amount"), "company_id", "left"))
    turnover = F.coalesce(F.col("monthly_amount"), F.lit(0.0)) * 12
    ratio = safe_divide(turnover, "annual_amount")
    return j.select("id_no", "company_id", ratio.alias("ratio")).select(
        "*", assign_bin("ratio", EXPOSURE_RATIO, "right").alias("bin_lo"), (F.col("ratio") > 10).alias("above_ten"))


def borrowing_to_limit(borrowing: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Annual borrowing over credit limit per borrower (zero limit: unknown), with ratio band."""
    j = borrowing.join(whitelist.select("id_no", "company_id", "credit_limit"), "id_no")
    ratio = safe_divide("annual_amount", "credit_limit")
    return j.select("id_no", "company_id", ratio.alias("ratio")).select(
        "*", assign_bin("ratio", EXPOSURE_RATIO, "right").alias("bin_lo"))


GAP_STATS = ("avg_tran_day", "std_tran_day", "max_tran_day")


def order_gap_distribution(gap_stats: DataFrame) -> DataFrame:
    """Companies per right-closed band of each order-gap statistic (values <= 0 dropped)."""
    long = gap_stats.select("company_id", F.inline(F.array(*[
        F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in GAP_STATS])))
    long = long.where(F.col("value") > 0)
    d = binned_distribution(long, "value", ORDER_GAP_DAYS, "right", [F.count("*").alias("companies")],
                            group_col="statistic", group_values=list(GAP_STATS))
    return d.select("statistic", "bin_lo", "bin_hi", F.col("companies").cast("long"))


# ------------------------------------------------------ credit programme ----

def credit_programme_summary(whitelist: DataFrame, companies: DataFrame, loans: DataFrame,
                             repayments: DataFrame) -> DataFrame:
    """One row: grants, total and mean limit, borrowers, take-up, balance and regions."""
    borrowers = loans.select("id_no").distinct()
    w = whitelist.join(borrowers.withColumn("_borrows", F.lit(1)), "id_no", "left").join(
        companies.select("company_id", "city_name"), "company_id", "left")
    g = w.agg(F.count("*").alias("grants"), F.sum("credit_limit").alias("_total"),
              F.count("_borrows").alias("borrowers"), F.count_distinct("city_name").alias("regions"))
    lent = loans.agg(F.sum("loan_amount").alias("_lent"))
    repaid = repayments.distinct().join(loans.select("due_no"), "due_no", "left_semi").agg(
        F.sum("capital").alias("_repaid"))
    one = with_scalars(with_scalars(g, lent), repaid)
    return one.select(
        "grants", to_double("_total").alias("total_limit"),
        exact_ratio("_total", "grants", 2).alias("mean_limit"), "borrowers",
        safe_divide("borrowers", "grants").alias("take_up"),
        (F.coalesce(to_double("_lent"), F.lit(0.0)) - F.coalesce(to_double("_repaid"), F.lit(0.0))).alias("balance"),
        "regions")


def merchants_by_limit(whitelist: DataFrame) -> DataFrame:
    """Whitelisted companies per exact credit limit with share, and a total row (limit null)."""
    g = summary_with_total(whitelist, "credit_limit", [F.count("*").alias("merchants")], key_name="credit_limit",
                           total_label=None)
    total = whitelist.agg(F.count("*").alias("_all"))
    return with_scalars(g, total).select("credit_limit", "merchants", safe_divide("merchants", "_all").alias("share"))


def credit_by_region(whitelist: DataFrame, companies: DataFrame) -> DataFrame:
    """Per city and in total (city null): total limit, companies, mean limit (2 dp) and shares."""
    j = whitelist.join(companies.select("company_id", "city_name"), "company_id").where(
        F.col("city_name").isNotNull())
    g = summary_with_total(j, "city_name", [F.sum("credit_limit").alias("_limit"), F.count("*").alias("merchants")],
                           key_name="city_name", total_label=None)
    # Grand totals as one global aggregate, so both merge into a single scalar subquery.
    tot = j.agg(F.sum("credit_limit").alias("_tl"), F.count("*").alias("_tm"))
    return with_scalars(g, tot).select(
        "city_name", to_double("_limit").alias("total_limit"), "merchants",
        exact_ratio("_limit", "merchants", 2).alias("mean_limit"),
        safe_divide("_limit", "_tl").alias("limit_share"), safe_divide("merchants", "_tm").alias("merchant_share"))


def credit_by_company_age(whitelist: DataFrame, companies: DataFrame, as_of) -> DataFrame:
    """Limit and companies per left-closed band of company age (whole days / 365)."""
    j = whitelist.join(companies.select("company_id", "register_time"), "company_id")
    years = floor_days(F.col("register_time"), ts_lit(as_datetime(as_of))) / F.lit(365.0)
    # Negative ages fall below the first band and are dropped with other out-of-range values.
    rows = j.withColumn("_years", years)
    d = binned_distribution(rows, "_years", COMPANY_AGE_YEARS, "left", [
        F.sum("credit_limit").alias("_limit"), F.count_distinct("company_id").alias("merchants")])
    d = with_shares(d, "merchants", "share")
    return d.select("bin_lo", "bin_hi", to_double("_limit").alias("total_limit"),
                    F.col("merchants").cast("long"),
                    exact_ratio("_limit", "merchants", 2).alias("mean_limit"), "share")


def credit_by_owner_age(whitelist: DataFrame, companies: DataFrame, as_of) -> DataFrame:
    """Limit and distinct certificates per left-closed band of owner age."""
    j = whitelist.join(companies.select("company_id", "legal_person_id", "certificate_num"), "company_id")
    age = age_in_years(birth_date_from_id("legal_person_id"), as_of)
    rows = j.withColumn("_age", age.cast("double"))
    d = binned_distribution(rows, "_age", OWNER_AGE_YEARS, "left", [
        F.sum("credit_limit").alias("_limit"), F.count_distinct("certificate_num").alias("companies")])
    d = with_shares(d, "companies", "share")
    return d.select("bin_lo", "bin_hi", to_double("_limit").alias("total_limit"),
                    F.col("companies").cast("long"),
                    exact_ratio("_limit", "companies", 2).alias("mean_limit"), "share")


def order_vs_loan_cadence(order_gaps: DataFrame, loan_gaps: DataFrame, companies: DataFrame,
                          grants: DataFrame) -> DataFrame:
    """Order-gap and loan-gap statistics side by side, one row per company and borrower.

    A company's borrowers are its owner and everyone named in a credit grant of the company.
    """
    owners = companies.select("company_id", F.col("legal_person_id").alias("id_no"))
    borrowers = owners.union(grants.select("company_id", "id_no")).distinct()
    c = companies.select("company_id", "certificate_num").join(borrowers, "company_id")
    return (c.join(order_gaps, "company_id").join(loan_gaps, "id_no")
             .select("company_id", "certificate_num", "id_no", *[x for x in order_gaps.columns if x != "company_id"],
                     *[x for x in loan_gaps.columns if x != "id_no"]))
