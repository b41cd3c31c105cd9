"""Loan book: monthly flows, balances, terms, arrears, ageing and cohorts.

Inputs are the bank's loan notes (one row per `due_no`) and repayments of
principal (several per note).  The repayment file carries exact repeated rows, so
every report that sums repayments first takes distinct rows.  Notes and their
repayments meet in one equi-join on `due_no`; per-note windows hold at most a few
rows, and month-level running totals run over aggregated months only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.bins import REPAY_DAYS, TERM_STAT_DAYS
from creditlens.functions.dates import month_key
from creditlens.functions.literals import date_lit
from creditlens.functions.numeric import exact_ratio, round_even, safe_divide, to_double
from creditlens.operators.gaps import gap_statistics
from creditlens.operators.tabulate import TOTAL_LABEL, binned_distribution, summary_with_total, with_scalars

COMPENSATION_SOURCE = 3  # repayment made by the guarantor
NORMAL_SOURCE = 1


def distinct_repayments(repayments: DataFrame) -> DataFrame:
    """Repayment rows with exact copies removed."""
    return repayments.distinct()


def extract_loans(loans: DataFrame, product: str, start, end) -> DataFrame:
    """Notes of one product with loan_date in [start, end], with their yyyy-MM month."""
    return (loans.where((F.col("prod_id") == product) & F.col("loan_date").between(date_lit(start), date_lit(end)))
                 .withColumn("month", month_key("loan_date")))


def extract_repayments(repayments: DataFrame, product: str, start, end) -> DataFrame:
    """Repayments of one product with repay_date in [start, end], with their month."""
    return (repayments.where((F.col("prod_id") == product)
                             & F.col("repay_date").between(date_lit(start), date_lit(end)))
                      .withColumn("month", month_key("repay_date")))


def monthly_disbursements(loans: DataFrame) -> DataFrame:
    """Per loan month and in total: amount, distinct borrowers, notes, mean note (2 dp)."""
    g = summary_with_total(loans, month_key("loan_date"), [
        F.sum("loan_amount").alias("_amount"), F.count_distinct("id_no").alias("borrowers"),
        F.count("*").alias("notes")])
    return g.select("month", to_double("_amount").alias("amount"), "borrowers", "notes",
                    exact_ratio("_amount", "notes", 2).alias("mean_amount"))


def monthly_repayments(repayments: DataFrame) -> DataFrame:
    """Per repayment month and in total: principal, borrowers, payments, mean payment (2 dp)."""
    g = summary_with_total(distinct_repayments(repayments), month_key("repay_date"), [
        F.sum("capital").alias("_amount"), F.count_distinct("id_no").alias("borrowers"),
        F.count("*").alias("payments")])
    return g.select("month", to_double("_amount").alias("amount"), "borrowers", "payments",
                    exact_ratio("_amount", "payments", 2).alias("mean_amount"))


def _running(df: DataFrame, col: str, out: str, order: str = "month") -> DataFrame:
    # Runs over one row per month: the window's single partition is bounded by the calendar.
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(col).over(w))


def monthly_balance(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Outstanding principal at each month end: cumulative lent minus cumulative repaid."""
    lent = loans.groupBy(month_key("loan_date").alias("month")).agg(F.sum("loan_amount").alias("_lent"))
    paid = distinct_repayments(repayments).groupBy(month_key("repay_date").alias("month")).agg(
        F.sum("capital").alias("_repaid"))
    both = lent.join(paid, "month", "full").where(F.col("month").isNotNull()).select(
        "month", F.coalesce(to_double("_lent"), F.lit(0.0)).alias("lent"),
        F.coalesce(to_double("_repaid"), F.lit(0.0)).alias("repaid"))
    out = _running(both.withColumn("_net", F.col("lent") - F.col("repaid")), "_net", "balance")
    return out.select("month", "lent", "repaid", "balance")


def monthly_interest(repayments: DataFrame) -> DataFrame:
    """Normal interest per repayment month and its running total (penalties excluded)."""
    g = distinct_repayments(repayments).groupBy(month_key("repay_date").alias("month")).agg(
        to_double(F.sum("normal_interest")).alias("interest"))
    return _running(g.where(F.col("month").isNotNull()), "interest", "cumulative_interest")


def loan_repayment_detail(loans: DataFrame, repayments: DataFrame, as_of) -> DataFrame:
    """Each note with each of its repayments (or one row when unpaid) and day counts.

    days_to_repay = repay - loan; contract_days = due - loan; overdue_days = repay - due,
    or for an unpaid note (as_of - due) - 1.  Orphan repayments do not appear.
    """
    r = distinct_repayments(repayments).select("due_no", "jnl_no", "repay_date", "capital", "repay_source")
    j = loans.select("due_no", "id_no", "loan_amount", "loan_date", "due_date").join(r, "due_no", "left")
    paid = F.col("jnl_no").isNotNull()
    overdue = F.when(paid, F.datediff("repay_date", "due_date")).otherwise(
        F.datediff(date_lit(as_of), F.col("due_date")) - 1)
    return j.select(
        "due_no", "id_no", "loan_amount", "loan_date", "due_date", "jnl_no", "repay_date", "capital",
        "repay_source",
        F.datediff("repay_date", "loan_date").alias("days_to_repay"),
        F.datediff("due_date", "loan_date").alias("contract_days"),
        overdue.cast("int").alias("overdue_days"))


def repayment_term_distribution(detail: DataFrame) -> DataFrame:
    """Borrowers, notes and principal per band of days to repay (left-closed bins)."""
    rows = detail.where(F.col("days_to_repay").isNotNull())
    out = binned_distribution(rows, F.col("days_to_repay").cast("double"), REPAY_DAYS, "left", [
        F.count_distinct("id_no").alias("borrowers"), F.count_distinct("due_no").alias("notes"),
        to_double(F.sum("capital")).alias("principal")])
    return out.select("bin_lo", "bin_hi", "borrowers", "notes", F.col("principal").cast("double"))


def overdue_detail(detail: DataFrame) -> DataFrame:
    """Rows overdue at the report date: late payments and unpaid notes past due."""
    return detail.where(F.col("overdue_days") > 0).select(
        "due_no", "jnl_no", "id_no", "due_date", "repay_date", "capital", "overdue_days")


def compensation_detail(detail: DataFrame, source: int = COMPENSATION_SOURCE) -> DataFrame:
    """Repayments made by the guarantor, with their loan details."""
    return detail.where(F.col("repay_source") == source).select(
        "due_no", "jnl_no", "id_no", "repay_date", "capital", "overdue_days")


def _month_summary(rows: DataFrame, date_col: str) -> DataFrame:
    g = summary_with_total(rows, month_key(date_col), [
        F.sum(F.coalesce(F.col("capital"), F.lit(0))).alias("_p"), F.count("*").alias("rows"),
        F.count_distinct("id_no").alias("borrowers")])
    return g.select("month", F.coalesce(to_double("_p"), F.lit(0.0)).alias("principal"), "rows", "borrowers")


def overdue_by_month(overdue: DataFrame) -> DataFrame:
    """Overdue principal, rows and borrowers by due month, with a total row."""
    return _month_summary(overdue, "due_date")


def compensation_by_month(compensation: DataFrame) -> DataFrame:
    """Compensation principal, payments and borrowers by repayment month, with a total row."""
    return _month_summary(compensation, "repay_date")


def borrower_month_matrix(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Borrower x month (long form): lent, notes, principal repaid and payments; 0 when absent."""
    lent = loans.groupBy("id_no", month_key("loan_date").alias("month")).agg(
        F.sum("loan_amount").alias("_lent"), F.count_distinct("due_no").alias("_notes"))
    paid = distinct_repayments(repayments).groupBy("id_no", month_key("repay_date").alias("month")).agg(
        F.sum("capital").alias("_repaid"), F.count("*").alias("_payments"))
    j = lent.join(paid, ["id_no", "month"], "full")
    return j.select("id_no", "month",
                    F.coalesce(to_double("_lent"), F.lit(0.0)).alias("lent"),
                    F.coalesce(F.col("_notes"), F.lit(0)).cast("long").alias("notes"),
                    F.coalesce(to_double("_repaid"), F.lit(0.0)).alias("repaid"),
                    F.coalesce(F.col("_payments"), F.lit(0)).cast("long").alias("payments"))


def borrower_term_stats(detail: DataFrame) -> DataFrame:
    """Per borrower: mean, sample std, max and min of days to repay (2 dp)."""
    d = F.col("days_to_repay").cast("double")
    return detail.where(F.col("days_to_repay").isNotNull()).groupBy("id_no").agg(
        round_even(F.avg(d), 2).alias("mean_days"), round_even(F.stddev_samp(d), 2).alias("std_days"),
        round_even(F.max(d), 2).alias("max_days"), round_even(F.min(d), 2).alias("min_days"))


TERM_STATS = ("mean_days", "std_days", "max_days", "min_days")


def term_stats_distribution(stats: DataFrame) -> DataFrame:
    """Borrowers per right-closed band of each repayment-term statistic."""
    long = stats.select("id_no", F.inline(F.array(*[
        F.struct(F.lit(s).alias("statistic"), F.col(s).alias("value")) for s in TERM_STATS])))
    long = long.where(F.col("value").isNotNull() & (F.col("value") > 0))
    out = binned_distribution(long, "value", TERM_STAT_DAYS, "right", [F.count("id_no").alias("borrowers")],
                              group_col="statistic", group_values=list(TERM_STATS))
    return out.select("statistic", "bin_lo", "bin_hi", F.col("borrowers").cast("long"))


def loan_running_balance(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Per note and payment date: paid that day, cumulative paid and remaining balance.

    Payments of one day are summed first; a note without payments gets one row with
    repay_date null and its full balance.  The window runs per note (a few rows).
    """
    daily = distinct_repayments(repayments).groupBy("due_no", "repay_date").agg(F.sum("capital").alias("_paid"))
    j = loans.select("due_no", "loan_amount").join(daily, "due_no", "left")
    w = Window.partitionBy("due_no").orderBy("repay_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paid = F.coalesce(to_double("_paid"), F.lit(0.0))
    cum = F.sum(paid).over(w)
    return j.select("due_no", "repay_date", "loan_amount", paid.alias("paid"), cum.alias("cumulative_paid"),
                    (to_double("loan_amount") - cum).alias("balance"))


def delinquency_ageing(running: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    """Arrears bucket of each ledger row: pre-payment balance in its 30-day overdue band.

    overdue_days = repay - due (or (as_of - due) - 1 on the unpaid row); bucket k =
    ceil(overdue_days / 30) when overdue (M1 is 1-30 days); collected = loan - pre_balance.
    """
    j = running.join(loans.select("due_no", "due_date"), "due_no")
    overdue = F.when(F.col("repay_date").isNotNull(), F.datediff("repay_date", "due_date")).otherwise(
        F.datediff(date_lit(as_of), F.col("due_date")) - 1)
    pre = F.col("balance") + F.col("paid")
    return j.select(
        "due_no", "repay_date", overdue.cast("int").alias("overdue_days"),
        F.when(overdue > 0, F.ceil(overdue / F.lit(30))).cast("int").alias("bucket"),
        pre.alias("pre_balance"), (to_double("loan_amount") - pre).alias("collected"))


def repayment_cohorts(detail: DataFrame, loans: DataFrame) -> DataFrame:
    """Loan month x repayment month principal, with each loan month's lent and unpaid amounts.

    A row with repay_month '合计' per loan month holds all of that month's repayments.
    Lent counts every note of the month once; unpaid = lent - the month's total repaid.
    """
    lm = month_key("loan_date")
    lent = loans.groupBy(lm.alias("loan_month")).agg(F.sum("loan_amount").alias("_lent"))
    paid = detail.where(F.col("repay_date").isNotNull()).select(
        lm.alias("loan_month"), month_key("repay_date").alias("repay_month"), "capital")
    cells = paid.groupBy("loan_month", "repay_month").agg(F.sum("capital").alias("_repaid"))
    totals = paid.groupBy("loan_month").agg(F.sum("capital").alias("_total"))
    months = lent.join(totals, "loan_month", "left")
    rows = cells.unionByName(
        months.select("loan_month", F.lit(TOTAL_LABEL).alias("repay_month"), F.col("_total").alias("_repaid")))
    j = rows.join(months, "loan_month")
    return j.select("loan_month", "repay_month",
                    F.coalesce(to_double("_repaid"), F.lit(0.0)).alias("repaid"),
                    to_double("_lent").alias("lent"),
                    (to_double("_lent") - F.coalesce(to_double("_total"), F.lit(0.0))).alias("unpaid"))


def borrower_cohorts(detail: DataFrame, loans: DataFrame) -> DataFrame:
    """Per borrower: principal by loan month and repayment month, and lent per loan month."""
    lm = month_key("loan_date")
    lent = loans.groupBy("id_no", lm.alias("loan_month")).agg(F.sum("loan_amount").alias("_lent"))
    cells = (detail.where(F.col("repay_date").isNotNull())
                   .groupBy("id_no", lm.alias("loan_month"), month_key("repay_date").alias("repay_month"))
                   .agg(F.sum("capital").alias("_repaid")))
    j = lent.join(cells, ["id_no", "loan_month"], "left")
    return j.select("id_no", "loan_month", "repay_month",
                    F.coalesce(to_double("_repaid"), F.lit(0.0)).alias("repaid"), to_double("_lent").alias("lent"))


def loan_book_summary(loans: DataFrame, repayments: DataFrame,
                      source: int = COMPENSATION_SOURCE) -> DataFrame:
    """One row: borrowers, lent, mean per borrower, repaid, balance, compensation figures."""
    r = distinct_repayments(repayments)
    l_agg = loans.agg(F.count_distinct("id_no").alias("borrowers"), F.sum("loan_amount").alias("_lent"))
    on_book = r.join(loans.select("due_no"), "due_no", "left_semi").agg(F.sum("capital").alias("_repaid"))
    comp = r.where(F.col("repay_source") == source).agg(
        F.sum("capital").alias("_comp"), F.count_distinct("id_no").alias("compensation_borrowers"))
    one = with_scalars(with_scalars(l_agg, on_book), comp)
    lent = F.coalesce(to_double("_lent"), F.lit(0.0))
    repaid = F.coalesce(to_double("_repaid"), F.lit(0.0))
    return one.select("borrowers", lent.alias("lent"),
                      exact_ratio(F.coalesce(F.col("_lent"), F.lit(0)), F.col("borrowers"), 2).alias("mean_per_borrower"),
                      repaid.alias("repaid"), (lent - repaid).alias("balance"),
                      F.coalesce(to_double("_comp"), F.lit(0.0)).alias("compensation"),
                      "compensation_borrowers")


def loan_gap_stats(loans: DataFrame) -> DataFrame:
    """Per borrower: mean, sample std, max and min days between consecutive loans (2 dp)."""
    stats = gap_statistics(loans.select("id_no", "loan_date"), ["id_no"], "loan_date", kind="date")
    return stats.select("id_no", *[round_even(F.col(f"gap_{s}"), 2).alias(f"{s}_gap")
                                   for s in ("mean", "std", "max", "min")])


def annualized_borrowing(loans: DataFrame, as_of, period_days: int = 730) -> DataFrame:
    """Loan count and amount since as_of - period, scaled to one year (x 365 / period)."""
    start = _as_date(as_of) - dt.timedelta(days=period_days)
    recent = loans.where(F.col("loan_date") >= date_lit(start))
    scale = 365.0 / period_days
    return recent.groupBy("id_no").agg(
        (F.count("*") * F.lit(scale)).alias("annual_loans"),
        (to_double(F.sum("loan_amount")) * F.lit(scale)).alias("annual_amount"))


def new_borrowers(loans: DataFrame, month: str) -> DataFrame:
    """Borrowers whose first loan falls in `month` (yyyy-MM), with their loans that month."""
    first = dt.date.fromisoformat(month + "-01")
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    in_month = (F.col("loan_date") >= date_lit(first)) & (F.col("loan_date") < date_lit(nxt))
    g = loans.groupBy("id_no").agg(F.min("loan_date").alias("first_loan_date"), F.count_if(in_month).alias("loans"))
    return g.where((F.col("first_loan_date") >= date_lit(first)) & (F.col("first_loan_date") < date_lit(nxt)))


def notes_by_product(loans: DataFrame) -> DataFrame:
    """Per product: mean note amount, mean contract term in days, and notes."""
    return loans.groupBy("prod_id").agg(
        to_double(F.avg("loan_amount")).alias("mean_amount"),
        F.avg(F.datediff("due_date", "loan_date").cast("double")).alias("mean_term"),
        F.count("*").alias("notes"))



def borrower_utilisation(loans: DataFrame, repayments: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Per borrower and active month: lent, repaid, outstanding balance and its share of the limit.

    The balance is cumulative lent minus cumulative repaid over the borrower's months
    (a window per borrower, bounded by the calendar).  The limit is the highest active
    whitelist limit held under the borrower's id; a zero or missing limit gives a null
    utilisation.
    """
    lent = loans.groupBy("id_no", month_key("loan_date").alias("month")).agg(F.sum("loan_amount").alias("_lent"))
    paid = distinct_repayments(repayments).groupBy("id_no", month_key("repay_date").alias("month")).agg(
        F.sum("capital").alias("_repaid"))
    m = lent.join(paid, ["id_no", "month"], "full").select(
        "id_no", "month", F.coalesce("_lent", F.lit(0)).alias("_lent"), F.coalesce("_repaid", F.lit(0)).alias("_repaid"))
    w = Window.partitionBy("id_no").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = m.withColumn("_balance", F.sum(F.col("_lent") - F.col("_repaid")).over(w))
    limits = whitelist.groupBy("id_no").agg(F.max("credit_limit").alias("_limit"))
    j = m.join(limits, "id_no", "left")
    return j.select("id_no", "month", to_double("_lent").alias("lent"), to_double("_repaid").alias("repaid"),
                    to_double("_balance").alias("balance"), to_double("_limit").alias("credit_limit"),
                    safe_divide(F.col("_balance"), F.nullif(F.col("_limit"), F.lit(0))).alias("utilisation"))

def _as_date(v):
    from creditlens.functions.literals import as_date
    return as_date(v)


def loan_vintages(loans: DataFrame, repayments: DataFrame, last_month_end: dt.date) -> DataFrame:
    """Outstanding and overdue principal of each loan month at every later month end.

    A note's repayments travel with it as a short array, so each age is worked out on the
    note itself; notes are summed per loan month and age before the shuffle.
    """
    paid = distinct_repayments(repayments).groupBy("due_no").agg(
        F.collect_list(F.struct("repay_date", "capital")).alias("_paid"))
    ages = F.sequence(F.lit(0), F.months_between(F.lit(last_month_end), F.last_day("loan_date")).cast("int"))
    notes = (loans.where(F.col("loan_date") <= date_lit(last_month_end)).join(paid, "due_no", "left")
             .withColumn("age_months", F.explode(ages))
             .withColumn("_day", F.last_day(F.add_months(F.trunc("loan_date", "month"), F.col("age_months")))))
    repaid = F.expr("""coalesce(aggregate(filter(_paid, p -> p.repay_date <= _day), cast(0 as decimal(28,2)),
                                          (s, p) -> cast(s + p.capital as decimal(28,2))), 0)""")
    late = (F.col("due_date") < F.col("_day")) & (F.col("_balance") > 0)
    per = (notes.withColumn("_balance", F.col("loan_amount") - repaid)
           .groupBy(month_key("loan_date").alias("loan_month"), "age_months")
           .agg(to_double(F.sum("loan_amount")).alias("lent"), to_double(F.sum("_balance")).alias("outstanding"),
                to_double(F.sum(F.when(late, F.col("_balance")).otherwise(0))).alias("overdue")))
    return per.withColumn("overdue_share", safe_divide(F.col("overdue"), F.col("lent")))


def month_business_summary(whitelist: DataFrame, loans: DataFrame, repayments: DataFrame, month: str) -> DataFrame:
    """Grants, loans, repayments and compensation: in total, in the month, and of its new borrowers.

    Repayments count for the borrower of their note; those without a note are left out.
    """
    fresh = new_borrowers(loans, month).select("id_no", F.lit(True).alias("_new"))

    def scoped(rows: DataFrame, day: str, dated: bool) -> DataFrame:
        """Each row once for every scope that it belongs to."""
        now = month_key(day) == month
        new = F.coalesce("_new", F.lit(False)) & (now if dated else F.lit(True))
        scopes = F.array(F.lit("all"), F.when(now, "month"), F.when(new, "new_borrowers"))
        return rows.join(fresh, "id_no", "left").withColumn("scope", F.explode(F.array_compact(scopes)))

    paid = (distinct_repayments(repayments).drop("id_no").join(loans.select("due_no", "id_no"), "due_no"))
    compensated = F.col("repay_source") == COMPENSATION_SOURCE
    parts = [
        scoped(whitelist, "audit_time", False).groupBy("scope").agg(
            F.count("*").alias("grants"), to_double(F.sum("credit_limit")).alias("total_limit")),
        scoped(loans, "loan_date", True).groupBy("scope").agg(
            F.count_distinct("id_no").alias("borrowers"), to_double(F.sum("loan_amount")).alias("lent")),
        scoped(paid, "repay_date", True).groupBy("scope").agg(
            to_double(F.sum("capital")).alias("repaid"), F.count_if(compensated).alias("compensations"),
            F.count_distinct(F.when(compensated, F.col("id_no"))).alias("compensated_borrowers"),
            to_double(F.sum(F.when(compensated, F.col("capital")))).alias("compensation")),
    ]
    out = loans.sparkSession.createDataFrame([("all",), ("month",), ("new_borrowers",)], "scope string")
    for part in parts:
        out = out.join(part, "scope", "left")
    return out.fillna(0)
