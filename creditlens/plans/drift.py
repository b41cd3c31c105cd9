"""Watching the scorecard over time: its grade mix month by month, and how its grades repaid.

The population scorecard is run as of many days at once.  The order lines are reduced to half-days
first, and every run puts its two years together from them, so the lines are read once
however many runs there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions.dates import month_key
from creditlens.functions.literals import date_lit
from creditlens.functions.numeric import safe_divide, to_double
from creditlens.functions.policy import Band, Weight, load_bands, load_weights
from creditlens.operators import scorecard as sc
from creditlens.operators.asof import daily_activity, window_indicators
from creditlens.plans.credit import CALIBRATION_YEARS, DEFAULT_AS_OF
from creditlens.session import materialize
from creditlens.sources.tables import read_table

#: Day of the backtested run; its companies' loans are followed until the reporting date.
BACKTEST_DAY = dt.date(2018, 8, 1)


def score_runs(daily: DataFrame, days: list[dt.date], weights: list[Weight], bands: list[Band],
               years: int = CALIBRATION_YEARS) -> DataFrame:
    """Run the population scorecard as of each day: as_of, company_id, score, clamped_score, grade.

    A run scores every company that bought in the `years` before its day against the bounds of that run.
    """
    names = [w.name for w in weights]
    companies = daily.where("role = 0").select(F.col("company").alias("company_id")).distinct()
    requests = companies.withColumn("as_of", F.explode(F.array(*[date_lit(d) for d in days])))
    known = materialize(window_indicators(daily, requests, years, years).where("purchase_lines > 0")
                        .select("as_of", "company_id", *names), "run-indicators")
    # One row of bounds per day.
    rows = known.join(F.broadcast(sc.batch_bounds(known, names, ["as_of"])), "as_of")
    scored = sc.weighted_score(rows.select("as_of", "company_id", *sc.normalized_columns(weights)), weights, ["as_of", "company_id"])
    return sc.clamp_score(scored).withColumn("grade", sc.grade_by_bands(F.col("clamped_score"), bands)[0])


def grade_mix(runs: DataFrame) -> DataFrame:
    """Companies, their share and mean score per run and grade; a run is named by the month it closes."""
    mix = (runs.groupBy(month_key(F.date_sub("as_of", 1)).alias("month"), "grade")
           .agg(F.count("*").alias("companies"), F.avg("clamped_score").alias("mean_score")))
    return mix.select("month", "grade", "companies",
                      (F.col("companies") / F.sum("companies").over(Window.partitionBy("month"))).alias("share"), "mean_score")


def follow_loans(run: DataFrame, loans: DataFrame, repayments: DataFrame, since: dt.date, until: dt.date) -> DataFrame:
    """What companies borrowed from `since` on, due before `until`, and repaid late, per grade of an earlier run.

    The late amount of a note is what was not repaid by its due date.  Borrowers that the run did
    not score form a row of their own (scored false).
    """
    notes = loans.where((F.col("loan_date") >= date_lit(since)) & (F.col("due_date") < date_lit(until))).select(
        "due_no", "merchant_no", "loan_amount", "due_date", F.regexp_extract("merchant_no", "^M([0-9]+)$", 1).try_cast("long").alias("company_id"))
    paid = (repayments.distinct().join(notes.select("due_no", "due_date"), "due_no").where("repay_date <= due_date")
            .groupBy("due_no").agg(F.sum("capital").alias("paid")))
    late = F.greatest(F.col("loan_amount") - F.coalesce("paid", F.lit(0)), F.lit(0))
    borrowed = (notes.join(paid, "due_no", "left").groupBy("company_id", "merchant_no")
                .agg(F.count("*").alias("notes"), F.sum("loan_amount").alias("lent"), F.sum(late).alias("late")))
    graded = run.select("company_id", "grade", F.lit(True).alias("scored"))
    # A company counts once, however its merchant numbers are written.
    who = F.when(F.col("scored"), F.col("company_id").cast("string")).otherwise(F.col("merchant_no"))
    both = graded.join(borrowed, "company_id", "full").withColumn("scored", F.coalesce("scored", F.lit(False)))
    return (both.groupBy("scored", "grade")
            .agg(F.count_distinct(who).alias("companies"), F.coalesce(F.sum("notes"), F.lit(0)).alias("notes"),
                 F.coalesce(to_double(F.sum("lent")), F.lit(0.0)).alias("lent"), F.coalesce(to_double(F.sum("late")), F.lit(0.0)).alias("late"))
            .withColumn("late_share", safe_divide("late", "lent")))


def month_ends(lines: DataFrame) -> list[dt.date]:
    """The first day after each month from the earliest to the latest order."""
    first, last = lines.agg(F.min("order_time"), F.max("order_time")).first()
    if first is None:
        return []
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def _runs(spark: SparkSession, root: str, lines: DataFrame, days: list[dt.date]) -> DataFrame:
    return score_runs(daily_activity(lines), days, load_weights(read_table(spark, root, "score_weights")),
                      load_bands(read_table(spark, root, "grade_bands")))


def run_population_scores_by_grade_and_month(spark: SparkSession, root: str) -> DataFrame:
    """Grade mix of the population scorecard at every month end of the ledger."""
    lines = read_table(spark, root, "trade_lines")
    return grade_mix(_runs(spark, root, lines, month_ends(lines) or [DEFAULT_AS_OF]))


def run_backtest_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """How the grades of a past day repaid the loans taken since."""
    run = _runs(spark, root, read_table(spark, root, "trade_lines"), [BACKTEST_DAY])
    return follow_loans(run, read_table(spark, root, "bank_loans"), read_table(spark, root, "bank_repayments"), BACKTEST_DAY, DEFAULT_AS_OF)
