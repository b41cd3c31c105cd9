"""Continuous scoring of credit applications, each as of its own day.

Every application widens the indicator bounds that it and all later ones are scored against, as if
they were scored one by one in order of apply time.  A micro-batch does so for all its
applications at once: it starts from the bounds that the batch before it left, computes the
bounds each application sees with running extremes, and leaves the widened ones under its own
number.  A batch replayed after a failure starts from the same bounds and writes the same rows, so
neither restarts nor the sizes of batches change a score.

Applications are expected to land in order of their apply time; within a batch any order will do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.functions.policy import Band, CreditRules, Weight
from creditlens.operators import scorecard as sc
from creditlens.operators.asof import indicators_as_of
from creditlens.session import materialize

KEY = "register_no"
BUY_AMOUNT, SALE_AMOUNT = "month_amt_orders", "sale_month_amt_orders"


@dataclass(frozen=True)
class ApplicationScoring:
    """What applications are scored with, and the folder `out` that keeps scores and bounds.

    `daily` is the order ledger as reduced by `daily_activity`; `start` holds the bounds
    (index_name, min, max, avg) that the first application widens.
    """

    daily: DataFrame
    weights: list[Weight]
    bands: list[Band]
    rules: CreditRules
    start: DataFrame
    out: str

    def bounds_before(self, spark: SparkSession, batch: int) -> DataFrame:
        """The bounds that the batches before number `batch` have left."""
        try:
            kept = spark.read.parquet(f"{self.out}/bounds").where(F.col("batch") < batch)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.start
        last = kept.agg(F.max("batch")).first()[0]
        return self.start if last is None else kept.where(F.col("batch") == last).drop("batch")

    def score_batch(self, applications: DataFrame, batch: int) -> None:
        """Score the applications of one batch and keep the bounds they leave.

        Applicants without purchases or sales in the look-back are listed under `unscorable` and
        widen nothing.
        """
        names = [w.name for w in self.weights]
        requests = applications.select(KEY, "company_id", "apply_time", F.to_date("apply_time").alias("as_of"))
        known = materialize(indicators_as_of(self.daily, requests, KEY, self.rules.buy_years, self.rules.sale_years)
                            .select(*requests.columns, "purchase_lines", "sale_lines",
                                    *dict.fromkeys([*names, BUY_AMOUNT, SALE_AMOUNT])), "requested-indicators")
        scorable = (F.col("purchase_lines") > 0) & (F.col("sale_lines") > 0)
        self._keep(known.where(~scorable).select(*requests.columns, "purchase_lines", "sale_lines"), "unscorable", batch)

        able, before = known.where(scorable), self.bounds_before(applications.sparkSession, batch)
        seen = sc.running_bounds(before, able, self.weights, ["apply_time"], [KEY])
        rows = able.join(sc.bounds_rows(seen, names, [KEY]), KEY)
        carried = [KEY, "company_id", "as_of", F.col(BUY_AMOUNT).alias("_buy"), F.col(SALE_AMOUNT).alias("_sale")]
        scored = sc.clamp_score(sc.weighted_score(rows.select(*carried, *sc.normalized_columns(self.weights)), self.weights,
                                                  [KEY, "company_id", "as_of", "_buy", "_sale"]))
        grade, ceiling = sc.grade_by_bands(F.col("clamped_score"), self.bands)
        graded = scored.withColumns({"grade": grade, "ceiling": ceiling})
        decided = graded.select("*", *sc.decide(F.col("grade"), F.col("_buy"), F.col("_sale"), F.col("ceiling"),
                                                sc.passing_grades(self.bands), self.rules))
        self._keep(decided.select(KEY, "company_id", "as_of", "score", "grade", "decision", "credit_limit"), "scores", batch)
        # Written last: a batch counts as done for its successors only with all its rows.
        self._keep(sc.widen_bounds(before, able, self.weights).coalesce(1), "bounds", batch)

    def _keep(self, rows: DataFrame, table: str, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.out}/{table}/batch={batch}")

    def start_stream(self, spark: SparkSession, source: str, schema, checkpoint: str,
                     files_per_batch: int | None = None) -> StreamingQuery:
        """Score the application files that have landed in `source` since the last run, then stop."""
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
        return (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(self.score_batch).trigger(availableNow=True).start())

    def scores(self, spark: SparkSession) -> DataFrame:
        """All scores so far."""
        return spark.read.parquet(f"{self.out}/scores").drop("batch")

    def unscorable(self, spark: SparkSession) -> DataFrame:
        """Applications whose applicant lacks purchases or sales in the look-back."""
        return spark.read.parquet(f"{self.out}/unscorable").drop("batch")
