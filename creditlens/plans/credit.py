"""Credit jobs: calibrate, score the population, score applications, refresh decisions.

Each `run_*` function takes (spark, root) where root is the folder holding the
tables, reads what it needs, and returns a lazy DataFrame.  The compositions below
them take DataFrames and explicit parameters and can be reused on any inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.literals import as_datetime, ts_lit, years_before
from creditlens.functions.policy import (
    CreditRules, Weight, load_bands, load_credit_rules, load_weights, parse_credit_rules,
)
from creditlens.operators import indicators as ind
from creditlens.operators import scorecard as sc
from creditlens.plans.calibration import Calibration, publish_calibration
from creditlens.plans.ingest import run_folder
from creditlens.plans.quality import exact_ratio_sql
from creditlens.session import materialize
from creditlens.sources.snapshots import replace_rows, write_snapshot
from creditlens.sources.tables import read_table

# Reporting as-of date of the ledgers (midnight), used when a job is not given one.
DEFAULT_AS_OF = dt.date(2019, 8, 1)
# Day of the calibration before that.
PREVIOUS_AS_OF = dt.date(2019, 7, 1)
CALIBRATION_YEARS = 2

# Indicators the approval rule reads: monthly purchase and sale amounts.
BUY_AMOUNT = "month_amt_orders"
SALE_AMOUNT = "sale_month_amt_orders"


# --------------------------------------------------------- population ----

def population_indicators(lines: DataFrame, names, as_of) -> DataFrame:
    """Named indicators for every buying company (sale_ names from its seller side).

    Only the measure families those names need are computed.
    """
    buy_groups, sell_groups = ind.groups_for(names)
    both = ind.two_sided_indicators(lines, as_of, buy_groups, sell_groups)
    return both.select("company_id", *[c for c in names if c in both.columns])


def population_weighted_score(lines: DataFrame, weights: list[Weight], as_of,
                              extra: tuple[str, ...] = ()) -> DataFrame:
    """Score every buying company against the population's own bounds.

    Null indicators count as 0; the bounds (min, max, mean) are one aggregate row
    broadcast to every company.  Extra indicator columns are carried along.
    """
    names = [w.name for w in weights]
    carried = ["company_id"] + list(extra)
    # Saved once: the bounds, the scores and the rank all read it.
    indicators = materialize(population_indicators(lines, list(dict.fromkeys(names + list(extra))), as_of),
                             "population-indicators")
    bounds = sc.batch_bounds(indicators, names)
    normalized = sc.normalize(indicators, bounds, weights, carried)
    return sc.weighted_score(normalized, weights, carried)


def score_population(lines: DataFrame, weights: list[Weight], bands, as_of,
                     clamp: str = "clamp100") -> DataFrame:
    """Whole population scorecard: score, rank, clamp, band grade, ceiling, limit, decision."""
    return decide_scores(population_weighted_score(lines, weights, as_of, extra=(BUY_AMOUNT, SALE_AMOUNT)), bands, clamp)


def score_calibrated(stored: Calibration, weights: list[Weight], bands) -> DataFrame:
    """The population scorecard of a stored calibration: its companies against its bounds."""
    return decide_scores(score_against(stored.indicators, stored.bounds, weights, (BUY_AMOUNT, SALE_AMOUNT)), bands)


def score_against(indicators: DataFrame, bounds: DataFrame, weights: list[Weight], extra: tuple[str, ...] = ()) -> DataFrame:
    """Score companies against stored bounds, which are neither widened nor clip a value."""
    carried = ["company_id", *extra]
    row = sc.bounds_row(bounds, [w.name for w in weights])
    return sc.weighted_score(sc.normalize(indicators, row, weights, carried), weights, carried)


def decide_scores(scored: DataFrame, bands, clamp: str = "clamp100") -> DataFrame:
    """Rank, clamp, grade and decide scored companies under the fixed approval rule."""
    ranked = sc.score_rank(scored)
    clamped = sc.clamp_score(ranked, clamp)
    grade, ceiling = sc.grade_by_bands(F.col("clamped_score"), bands)
    graded = clamped.select("*", grade.alias("grade"), ceiling.alias("ceiling"))
    decided = graded.select("*", *sc.decide(F.col("grade"), F.col(BUY_AMOUNT), F.col(SALE_AMOUNT),
                                            F.col("ceiling"), sc.passing_grades(bands)))
    return decided.select("company_id", "score", "score_rank", "clamped_score", "grade", "ceiling",
                          BUY_AMOUNT, SALE_AMOUNT, "credit_limit", "decision", "reason", "remark")


def calibrate_population(lines: DataFrame, as_of, years: int | None = CALIBRATION_YEARS, names=None):
    """Indicators of every company over the look-back years (None: all lines), and their bounds snapshot.

    With `names`, only those indicators (and the measure families behind them) are
    calibrated; by default all 58 numeric indicators are.
    """
    recent = lines if years is None else lookback(lines, as_of, years)
    if names is None:
        indicators = ind.company_indicators(recent, recent, as_of)
        names = ind.ALL_NUMERIC_INDICATORS
    else:
        indicators = population_indicators(recent, list(names), as_of)
    bounds = sc.indicator_bounds(indicators, list(names))
    return indicators, bounds


def store_calibration(lines: DataFrame, folder: str, as_of, years: int | None = CALIBRATION_YEARS,
                      names=None) -> Calibration:
    """Calibrate on the lines of the years before `as_of`, that midnight excluded, and publish the result."""
    past = lines.where(F.col("order_time") < ts_lit(as_of_datetime(as_of)))
    indicators, _ = calibrate_population(past, as_of, years, names)
    return publish_calibration(indicators, folder, as_of, names or ind.ALL_NUMERIC_INDICATORS)


# -------------------------------------------------------- applications ----

def lookback(lines: DataFrame, as_of, years: int) -> DataFrame:
    """Lines with order_time strictly after as_of minus `years` calendar years (no upper bound)."""
    start = years_before(as_of_datetime(as_of), years)
    return lines.where(F.col("order_time") > ts_lit(start))


def as_of_datetime(as_of) -> dt.datetime:
    return as_datetime(as_of)


def _side_starts(rules: CreditRules):
    """Start (exclusive) of the purchase and of the sale look-back."""
    as_of = as_of_datetime(rules.as_of)
    return years_before(as_of, rules.buy_years), years_before(as_of, rules.sale_years)


def application_indicators(applications: DataFrame, lines: DataFrame, rules: CreditRules,
                           names=None) -> DataFrame:
    """62 indicators per (register_no, company_id); applications lacking purchases are absent.

    The look-back of each side is the same for every application, so indicators are
    computed once per company (one pass over the lines, both roles, each with its own
    look-back) and only those per-company rows are joined to the applications.  A
    platform seller with a large share of all lines is thus aggregated map-side and
    never joined line by line; a company that applies twice reuses its row.  With
    `names`, only the measure families behind those indicators are computed (line
    counts are always kept on both sides, as they tell whether a side exists).
    """
    return _per_application(applications, lookback_indicators(lines, rules, names))


def lookback_indicators(lines: DataFrame, rules: CreditRules, names=None) -> DataFrame:
    """Indicators of every buying company, each side in the look-back that the rules give it."""
    if names is None:
        buy_groups, sell_groups = set(ind.GROUPS), set(ind.GROUPS)
    else:
        buy_groups, sell_groups = ind.groups_for(names)
        buy_groups, sell_groups = buy_groups | {"status"}, sell_groups | {"status"}
    return ind.two_sided_indicators(lines, rules.as_of, buy_groups, sell_groups, since=_side_starts(rules))


def _per_application(applications: DataFrame, per_company: DataFrame) -> DataFrame:
    apps = applications.select("register_no", "company_id")
    return apps.join(per_company, "company_id").select(
        "register_no", "company_id", *[c for c in per_company.columns if c != "company_id"])


def require_both_sides(applications: DataFrame, lines: DataFrame, rules: CreditRules) -> DataFrame:
    """Per application: purchase and sale line counts in the look-back, and whether both exist.

    Counts are per company (map-side combined), then joined to the applications.
    """
    buy_start, sale_start = _side_starts(rules)
    t = F.col("order_time")
    b = (lines.where(t > ts_lit(buy_start)).groupBy("company_id").agg(F.count("*").alias("purchase_lines")))
    s = (lines.where(t > ts_lit(sale_start)).groupBy(F.col("seller_id").alias("company_id"))
              .agg(F.count("*").alias("sale_lines")))
    out = (applications.select("register_no", "company_id")
           .join(b, "company_id", "left").join(s, "company_id", "left")
           .fillna(0, ["purchase_lines", "sale_lines"]))
    return out.withColumn("scorable", (F.col("purchase_lines") > 0) & (F.col("sale_lines") > 0))


def score_applications(applications: DataFrame, lines: DataFrame, weights: list[Weight], bands,
                       rules: CreditRules, stored_bounds: DataFrame | None = None) -> DataFrame:
    """Rule-driven scoring of every scorable application.

    Indicators use each side's look-back; stored bounds (by default those of all companies over
    the calibration years) are widened once by the whole batch; scores are
    normalised (4 dp), weighted, ranked, clamped to 0-100, graded by the bands and
    decided by the rules.  Applications without purchase or sale lines are not
    scored (see `require_both_sides`).
    """
    keys = ["register_no", "company_id"]
    names = [w.name for w in weights]
    # Saved once: the applications and the calibration both read it.
    per_company = materialize(lookback_indicators(lines, rules, list(dict.fromkeys(names + [BUY_AMOUNT, SALE_AMOUNT]))),
                              "company-indicators")
    # Scorable: purchase lines (a buyer row exists) and sale lines (a seller row exists).
    app_ind = _per_application(applications, per_company.where(F.col("sale_order_count").isNotNull()))
    if stored_bounds is None and rules.buy_years == rules.sale_years == CALIBRATION_YEARS:
        stored_bounds = sc.indicator_bounds(per_company, names)
    elif stored_bounds is None:
        _, stored_bounds = calibrate_population(lines, rules.as_of, names=names)
    widened = sc.widen_bounds(stored_bounds, app_ind, weights)
    normalized = sc.normalize(app_ind, sc.bounds_row(widened, names), weights,
                              keys + [BUY_AMOUNT, SALE_AMOUNT])
    scored = sc.weighted_score(normalized, weights, keys + [BUY_AMOUNT, SALE_AMOUNT])
    ranked = sc.score_rank(scored)
    clamped = sc.clamp_score(ranked, "clamp100")
    grade, ceiling = sc.grade_by_bands(F.col("clamped_score"), bands)
    graded = clamped.select("*", grade.alias("grade"), ceiling.alias("ceiling"))
    decided = graded.select("*", *sc.decide(F.col("grade"), F.col(BUY_AMOUNT), F.col(SALE_AMOUNT),
                                            F.col("ceiling"), sc.passing_grades(bands), rules))
    return decided.select("register_no", "company_id", "score", "score_rank", "clamped_score", "grade",
                          "ceiling", BUY_AMOUNT, SALE_AMOUNT, "credit_limit", "decision", "reason",
                          "remark")


def approval_records(decisions: DataFrame) -> DataFrame:
    """The approval hand-over record: limit (0 when rejected), result, level, score, remark."""
    return decisions.select(
        "register_no",
        F.col("credit_limit").alias("model_limit"),
        F.col("decision").alias("model_result"),
        F.col("grade").alias("model_level"),
        F.col("clamped_score").alias("model_score"),
        F.col("remark"),
    )


def write_unscorable(sides: DataFrame, out: str) -> str:
    """Write the applications of `require_both_sides` that cannot be scored to a new folder, for follow-up."""
    sides.where(~F.col("scorable")).select("register_no", "company_id", "purchase_lines", "sale_lines").write.parquet(out)
    return out


# ----------------------------------------------------------------- jobs ----

def _policy(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF):
    weights = load_weights(read_table(spark, root, "score_weights"))
    bands = load_bands(read_table(spark, root, "grade_bands"))
    rules = load_credit_rules(read_table(spark, root, "credit_rules"), as_of)
    return weights, bands, rules


def _lines(spark, root):
    return read_table(spark, root, "trade_lines")


def run_weighted_score(spark: SparkSession, root: str) -> DataFrame:
    """Population score per buying company (company_id, score)."""
    weights = load_weights(read_table(spark, root, "score_weights"))
    return population_weighted_score(_lines(spark, root), weights, DEFAULT_AS_OF)


def run_score_rank(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of population scores, highest first (company_id, score, score_rank)."""
    return sc.score_rank(run_weighted_score(spark, root))


def run_grade_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Population score clamped to 0-100 with the fixed letter grade."""
    clamped = sc.clamp_score(run_weighted_score(spark, root), "clamp100")
    return clamped.select("company_id", "clamped_score", sc.grade_fixed(F.col("clamped_score")).alias("grade"))


def run_clamp_score(spark: SparkSession, root: str) -> DataFrame:
    """The three out-of-range score policies side by side."""
    scored = run_weighted_score(spark, root)
    for policy, column in (("clamp100", "clamped_100"), ("clamp90", "clamped_90"), ("mark_n", "marked_score")):
        scored = sc.clamp_score(scored, policy).withColumnRenamed("clamped_score", column)
    grade = F.coalesce("exception_grade", sc.grade_fixed(F.col("score")))
    return scored.withColumn("marked_grade", grade).drop("exception_grade")


def run_grade_by_bands(spark: SparkSession, root: str) -> DataFrame:
    """Clamped population score graded by the band table (grade, ceiling)."""
    bands = load_bands(read_table(spark, root, "grade_bands"))
    clamped = sc.clamp_score(run_weighted_score(spark, root), "clamp100")
    grade, ceiling = sc.grade_by_bands(F.col("clamped_score"), bands)
    return clamped.select("company_id", "clamped_score", grade.alias("grade"), ceiling.alias("ceiling"))


def run_score_population(spark: SparkSession, root: str) -> DataFrame:
    """Whole population scorecard with the fixed approval rule, from a stored calibration."""
    weights = load_weights(read_table(spark, root, "score_weights"))
    bands = load_bands(read_table(spark, root, "grade_bands"))
    names = list(dict.fromkeys([w.name for w in weights] + [BUY_AMOUNT, SALE_AMOUNT]))
    return score_calibrated(store_calibration(_lines(spark, root), run_folder(spark, "calibration"), DEFAULT_AS_OF, names=names),
                            weights, bands)


def run_score_with_stored_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Every company's score against the calibration stored a month earlier, with its grade."""
    weights = load_weights(read_table(spark, root, "score_weights"))
    bands = load_bands(read_table(spark, root, "grade_bands"))
    lines, names = _lines(spark, root), [w.name for w in weights]
    stored = store_calibration(lines, run_folder(spark, "calibration"), PREVIOUS_AS_OF, names=names)
    recent = lookback(lines, DEFAULT_AS_OF, CALIBRATION_YEARS).where(F.col("order_time") < ts_lit(DEFAULT_AS_OF))
    scored = sc.clamp_score(score_against(population_indicators(recent, names, DEFAULT_AS_OF), stored.bounds, weights))
    return scored.withColumn("grade", sc.grade_by_bands(F.col("clamped_score"), bands)[0])


def run_approve_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Limit, decision, reason and remark per company under the fixed rule."""
    weights = load_weights(read_table(spark, root, "score_weights"))
    bands = load_bands(read_table(spark, root, "grade_bands"))
    return score_population(_lines(spark, root), weights, bands, DEFAULT_AS_OF).select(
        "company_id", "grade", "decision", "reason", "credit_limit", "remark")


def run_grade_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each weighted indicator and the score, with non-null counts, per grade."""
    weights = load_weights(read_table(spark, root, "score_weights"))
    bands = load_bands(read_table(spark, root, "grade_bands"))
    lines = _lines(spark, root)
    names = [w.name for w in weights]
    scored = score_population(lines, weights, bands, DEFAULT_AS_OF)
    indicators = population_indicators(lines, names, DEFAULT_AS_OF)
    joined = scored.select("company_id", "grade", "clamped_score").join(indicators, "company_id")
    aggs = [F.count("*").alias("companies"), F.avg("clamped_score").alias("mean_score")]
    for n in names:
        aggs += [F.avg(F.col(n).cast("double")).alias(f"mean_{n}"), F.count(n).alias(f"count_{n}")]
    return joined.groupBy("grade").agg(*aggs)


def run_indicator_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Max, min and mean of the 58 numeric indicators over the whole population."""
    lines = _lines(spark, root)
    indicators = ind.company_indicators(lines, lines, DEFAULT_AS_OF)
    return sc.indicator_bounds(indicators, ind.ALL_NUMERIC_INDICATORS)


def run_calibrate_population(spark: SparkSession, root: str) -> DataFrame:
    """Store the indicators of every company over the two years before the as-of date; their bounds."""
    return store_calibration(_lines(spark, root), run_folder(spark, "calibration"), DEFAULT_AS_OF).bounds


def run_normalize_to_mean(spark: SparkSession, root: str) -> DataFrame:
    """Direction-avg normalisation of the population against the stored snapshot (unrounded)."""
    weights = load_weights(read_table(spark, root, "score_weights"))
    avg_weights = [w for w in weights if w.direction == "avg"] or [
        Weight(w.name, w.weight, "avg") for w in weights]
    lines = _lines(spark, root)
    names = [w.name for w in avg_weights]
    indicators = population_indicators(lines, names, DEFAULT_AS_OF)
    bounds = sc.indicator_bounds(indicators, names)
    return sc.normalize(indicators, sc.bounds_row(bounds, names), avg_weights, ["company_id"],
                        digits=None, directions=("avg",))


def run_application_indicators(spark: SparkSession, root: str) -> DataFrame:
    """62 indicators per credit application, each side in its rule look-back."""
    _, _, rules = _policy(spark, root)
    apps = read_table(spark, root, "credit_applications")
    return application_indicators(apps, _lines(spark, root), rules)


def run_require_both_sides(spark: SparkSession, root: str) -> DataFrame:
    """Purchase and sale lines per application in the look-back, and scorability; lists the unscorable ones."""
    _, _, rules = _policy(spark, root)
    apps = read_table(spark, root, "credit_applications")
    sides = materialize(require_both_sides(apps, _lines(spark, root), rules).select(
        "register_no", "company_id", "purchase_lines", "sale_lines", "scorable"), "application-sides")
    write_unscorable(sides, run_folder(spark, "unscorable"))
    return sides


def run_filter_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Order lines inside the two-year look-back before the as-of date."""
    return lookback(_lines(spark, root), DEFAULT_AS_OF, CALIBRATION_YEARS).select(
        "order_id", "line_no", "company_id", "seller_id", "order_time", "pay_amt", "order_status")


def run_parse_credit_rules(spark: SparkSession, root: str) -> DataFrame:
    """The rule table as typed policy values."""
    return parse_credit_rules(read_table(spark, root, "credit_rules"))


def _application_inputs(spark, root):
    weights, bands, rules = _policy(spark, root)
    return weights, bands, rules, read_table(spark, root, "credit_applications"), _lines(spark, root)


def run_normalize_stored(spark: SparkSession, root: str) -> DataFrame:
    """Application indicators normalised against the calibration snapshot (4 dp, unclipped)."""
    weights, _, rules, apps, lines = _application_inputs(spark, root)
    names = [w.name for w in weights]
    app_ind = application_indicators(apps, lines, rules, names=names)
    _, bounds = calibrate_population(lines, rules.as_of, names=names)
    return sc.normalize(app_ind, sc.bounds_row(bounds, names), weights, ["register_no", "company_id"])


def run_widen_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Calibration bounds widened by the applications' weighted indicators."""
    weights, _, rules, apps, lines = _application_inputs(spark, root)
    app_ind = application_indicators(apps, lines, rules)
    _, bounds = calibrate_population(lines, rules.as_of)
    return sc.widen_bounds(bounds, app_ind, weights)


def run_running_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Bounds each application sees when applications are scored in arrival order."""
    weights, _, rules, apps, lines = _application_inputs(spark, root)
    names = [w.name for w in weights]
    app_ind = application_indicators(apps, lines, rules, names=names).join(
        apps.select("register_no", "apply_time"), "register_no")
    _, bounds = calibrate_population(lines, rules.as_of, names=names)
    return sc.running_bounds(bounds, app_ind, weights, ["apply_time"], ["register_no", "company_id"])


def run_score_applications(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end rule-driven scoring of every scorable application."""
    weights, bands, rules, apps, lines = _application_inputs(spark, root)
    return score_applications(apps, lines, weights, bands, rules)


def run_approve_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule-driven decision per application with grade, amounts and ratio checks."""
    return run_score_applications(spark, root).select(
        "register_no", "company_id", "grade", BUY_AMOUNT, SALE_AMOUNT, "decision", "reason", "remark")


def run_approval_records(spark: SparkSession, root: str) -> DataFrame:
    """Final approval records per application."""
    return approval_records(run_score_applications(spark, root))


def run_refresh_application_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Rescore repeat applicants and replace their earlier approval rows.

    The earlier snapshot holds every application scored on lines loaded before the
    latest application arrived; applications of companies that applied more than
    once arrive again and are rescored on all lines.  Other rows are kept as they are.
    """
    weights, bands, rules, apps, lines = _application_inputs(spark, root)
    latest = apps.agg(F.max("apply_time")).first()[0]
    earlier_lines = lines.where(F.col("load_time") < ts_lit(latest)) if latest else lines
    snapshot = run_folder(spark, "approvals")
    write_snapshot(approval_records(score_applications(apps, earlier_lines, weights, bands, rules)), snapshot, ["register_no"])
    repeat = apps.groupBy("company_id").agg(F.count("*").alias("_n")).where("_n > 1").select("company_id")
    again = apps.join(repeat, "company_id", "left_semi")
    fresh = approval_records(score_applications(again, lines, weights, bands, rules))
    return replace_rows(snapshot, fresh, ["register_no"])


# ------------------------------------------------------- reference SQL ----
# DuckDB statements of what each job returns, over views named after the tables.

def _side_indicators_sql(key: str, prefix: str, table: str = "trade_lines", anchor: str = "2019-08-01") -> str:
    """The weighted indicators of one side (buyer or seller key), one row per key value."""
    fin = "order_status = '已完成'"
    ratio = exact_ratio_sql
    return f"""
SELECT {key} AS company_id,
  {ratio(f"count(*) FILTER (WHERE {fin})", "count(order_status)", 4)} AS {prefix}order_finish_rate,
  count(*) FILTER (WHERE order_status = '已取消') AS {prefix}order_cancel_count,
  round_even((epoch_us(max(order_time)) - epoch_us(min(order_time))) / 86400000000.0
             / nullif(count(order_status), 0), 1) AS {prefix}order_avg_date,
  coalesce(sum(pay_amt) FILTER (WHERE {fin} AND order_time >= TIMESTAMP '{anchor}' - INTERVAL 90 DAY), 0)::DOUBLE
    AS {prefix}amt_90_orders,
  coalesce({ratio(f"sum(pay_amt) FILTER (WHERE {fin} AND order_time IS NOT NULL)",
                  f"count(DISTINCT year(order_time) * 100 + month(order_time)) FILTER "
                  f"(WHERE {fin} AND order_time IS NOT NULL)", 2)}, 0) AS {prefix}month_amt_orders
FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}"""


def _side_gaps_sql(key: str, prefix: str, table: str = "trade_lines") -> str:
    return f"""
SELECT company_id, avg(gap) AS {prefix}avg_tran_day FROM (
  SELECT {key} AS company_id, round_even((epoch_us(order_time) - epoch_us(lag(order_time) OVER
         (PARTITION BY {key} ORDER BY order_time))) / 86400000000.0, 2) AS gap
  FROM (SELECT DISTINCT {key}, order_id, order_time FROM {table}
        WHERE order_status = '已完成' AND {key} IS NOT NULL AND order_time IS NOT NULL))
WHERE gap IS NOT NULL GROUP BY company_id"""


_NAMES = ("order_finish_rate", "order_cancel_count", "order_avg_date", "amt_90_orders", "month_amt_orders",
          "avg_tran_day")
_POPULATION = f"""
pop AS (SELECT DISTINCT company_id FROM trade_lines WHERE company_id IS NOT NULL),
buy AS ({_side_indicators_sql("company_id", "")}),
sell AS ({_side_indicators_sql("seller_id", "sale_")}),
bgap AS ({_side_gaps_sql("company_id", "")}),
sgap AS ({_side_gaps_sql("seller_id", "sale_")}),
ind AS (SELECT * FROM pop LEFT JOIN buy USING (company_id) LEFT JOIN sell USING (company_id)
        LEFT JOIN bgap USING (company_id) LEFT JOIN sgap USING (company_id)),
vals AS (UNPIVOT ind ON {", ".join(list(_NAMES) + ["sale_" + n for n in _NAMES])} INTO NAME index_name VALUE x),
xs AS (SELECT p.company_id, w.index_name, w.index_weight, w.index_direction, coalesce(v.x, 0)::DOUBLE AS x
       FROM pop p CROSS JOIN score_weights w
       LEFT JOIN vals v ON v.company_id = p.company_id AND v.index_name = w.index_name),
bnd AS (SELECT index_name, min(x) AS mn, max(x) AS mx, avg(x::DECIMAL(38,18))::DOUBLE AS mean FROM xs GROUP BY index_name),
terms AS (
  SELECT xs.company_id, xs.index_weight * CASE
    WHEN bnd.mx = bnd.mn THEN CASE WHEN xs.index_direction = 'max' THEN 0.0 ELSE 1.0 END
    ELSE round_even(CASE xs.index_direction
      WHEN 'max' THEN abs((xs.x - bnd.mn) / (bnd.mx - bnd.mn))
      WHEN 'min' THEN abs((bnd.mx - xs.x) / (bnd.mx - bnd.mn))
      ELSE abs((1 - abs(xs.x - bnd.mean)) / (bnd.mx - bnd.mn)) END, 4) END AS t
  FROM xs JOIN bnd USING (index_name)),
scores AS (SELECT company_id, round_even(sum(t), 4) AS score FROM terms GROUP BY company_id),
clamped AS (SELECT company_id, score, least(greatest(score, 0.0), 100.0) AS clamped_score FROM scores),
bands AS (
  SELECT grade, ceiling, result, priority,
         regexp_extract(b, '^\\s*([\\(\\[])\\s*(-?\\d+)\\s*,\\s*(-?\\d+)\\s*([\\)\\]])\\s*$', ['o', 'lo', 'hi', 'c']) AS p
  FROM (SELECT *, translate(trim(band), '（）［］，', '()[],') AS b FROM grade_bands)),
graded AS (
  SELECT c.company_id, c.clamped_score,
    (SELECT grade FROM bands WHERE (CASE WHEN p.o = '[' THEN c.clamped_score >= p.lo::DOUBLE
                                         ELSE c.clamped_score > p.lo::DOUBLE END)
                               AND (CASE WHEN p.c = ']' THEN c.clamped_score <= p.hi::DOUBLE
                                         ELSE c.clamped_score < p.hi::DOUBLE END)
     ORDER BY priority, grade LIMIT 1) AS grade
  FROM clamped c)"""
def _values_sql(name: str, table: str, anchor: str) -> str:
    """Common table expressions <name>_pop and <name>_vals: the buying companies of `table` and their indicators."""
    return f"""
{name}_pop AS (SELECT DISTINCT company_id FROM {table} WHERE company_id IS NOT NULL),
{name}_ind AS (SELECT * FROM {name}_pop
  LEFT JOIN ({_side_indicators_sql("company_id", "", table, anchor)}) USING (company_id)
  LEFT JOIN ({_side_indicators_sql("seller_id", "sale_", table, anchor)}) USING (company_id)
  LEFT JOIN (SELECT company_id, coalesce(avg_tran_day, 0) AS avg_tran_day
             FROM {name}_pop LEFT JOIN ({_side_gaps_sql("company_id", "", table)}) USING (company_id)) USING (company_id)
  LEFT JOIN ({_side_gaps_sql("seller_id", "sale_", table)}) USING (company_id)),
{name}_vals AS (UNPIVOT {name}_ind ON {", ".join(list(_NAMES) + ["sale_" + n for n in _NAMES])} INTO NAME index_name VALUE x)"""


SCORE_WITH_STORED_CALIBRATION_SQL = f"""
WITH before AS (SELECT * FROM trade_lines
                WHERE order_time > TIMESTAMP '2017-07-01' AND order_time < TIMESTAMP '2019-07-01'),
recent AS (SELECT * FROM trade_lines WHERE order_time > TIMESTAMP '2017-08-01' AND order_time < TIMESTAMP '2019-08-01'),
{_values_sql("old", "before", "2019-07-01")},
{_values_sql("new", "recent", "2019-08-01")},
bnd AS (SELECT index_name, round_even(min(x), 4) AS mn, round_even(max(x), 4) AS mx,
               round_even(avg(x::DECIMAL(38,18))::DOUBLE, 4) AS mean FROM old_vals GROUP BY index_name),
terms AS (
  SELECT p.company_id, w.index_weight * CASE
    WHEN b.mx = b.mn THEN CASE WHEN w.index_direction = 'max' THEN 0.0 ELSE 1.0 END
    ELSE round_even(CASE w.index_direction
      WHEN 'max' THEN abs((coalesce(v.x, 0) - b.mn) / (b.mx - b.mn))
      WHEN 'min' THEN abs((b.mx - coalesce(v.x, 0)) / (b.mx - b.mn))
      ELSE abs((1 - abs(coalesce(v.x, 0) - b.mean)) / (b.mx - b.mn)) END, 4) END AS t
  FROM new_pop p CROSS JOIN score_weights w JOIN bnd b USING (index_name)
  LEFT JOIN new_vals v ON v.company_id = p.company_id AND v.index_name = w.index_name),
scores AS (SELECT company_id, round_even(sum(t), 4) AS score FROM terms GROUP BY company_id),
clamped AS (SELECT *, least(greatest(score, 0.0), 100.0) AS clamped_score FROM scores),
bands AS (
  SELECT grade, priority, regexp_extract(translate(trim(band), '（）［］，', '()[],'),
         '^\\s*([\\(\\[])\\s*(-?\\d+)\\s*,\\s*(-?\\d+)\\s*([\\)\\]])\\s*$', ['o', 'lo', 'hi', 'c']) AS p FROM grade_bands)
SELECT company_id, score, clamped_score,
  (SELECT grade FROM bands
   WHERE (clamped_score > p.lo::DOUBLE OR p.o = '[' AND clamped_score = p.lo::DOUBLE)
     AND (clamped_score < p.hi::DOUBLE OR p.c = ']' AND clamped_score = p.hi::DOUBLE) ORDER BY priority, grade LIMIT 1) AS grade
FROM clamped"""
WEIGHTED_SCORE_SQL = f"WITH {_POPULATION} SELECT company_id, score FROM scores"
SCORE_RANK_SQL = (f"WITH {_POPULATION} SELECT company_id, score, dense_rank() OVER (ORDER BY score DESC) AS score_rank "
                  "FROM scores")
GRADE_FIXED_SQL = f"""
WITH {_POPULATION}
SELECT company_id, clamped_score, CASE WHEN clamped_score > 0 AND clamped_score <= 15 THEN 'E'
  WHEN clamped_score > 15 AND clamped_score <= 30 THEN 'D' WHEN clamped_score > 30 AND clamped_score <= 45 THEN 'C'
  WHEN clamped_score > 45 AND clamped_score <= 60 THEN 'B' WHEN clamped_score > 60 AND clamped_score <= 100 THEN 'A'
  END AS grade FROM clamped"""
GRADE_BY_BANDS_SQL = f"""
WITH {_POPULATION}
SELECT g.company_id, g.clamped_score, g.grade, (SELECT ceiling FROM grade_bands WHERE grade = g.grade) AS ceiling
FROM graded g"""
APPROVE_FIXED_SQL = f"""
WITH {_POPULATION},
d AS (SELECT g.company_id, g.grade, (SELECT ceiling FROM grade_bands WHERE grade = g.grade) AS ceiling,
             coalesce(i.month_amt_orders, 0) AS b, coalesce(i.sale_month_amt_orders, 0) AS s,
             coalesce(g.grade IN (SELECT grade FROM grade_bands WHERE trim(result) = '0'), FALSE) AS grade_ok
      FROM graded g JOIN ind i USING (company_id)),
r AS (SELECT *, CASE WHEN NOT grade_ok THEN 'grade' WHEN NOT b > 0 THEN 'buy' WHEN NOT s > 0 THEN 'sale'
                     WHEN NOT coalesce(b / nullif(s, 0) < 2, FALSE) THEN 'ratio' END AS reason FROM d)
SELECT company_id, grade, CASE WHEN reason IS NULL THEN 0 ELSE 1 END AS decision, reason,
       CASE WHEN reason IS NULL THEN round_even(least(b * 3, s * 3, coalesce(ceiling::DOUBLE, b * 3)), 4) ELSE 0.0 END
         AS credit_limit,
       CASE reason WHEN 'grade' THEN '评分等级: ' || coalesce(grade, '-')
                   WHEN 'buy' THEN '月均采购订单: ' || b::VARCHAR || ' (>0)'
                   WHEN 'sale' THEN '月均销售订单: ' || s::VARCHAR || ' (>0)'
                   WHEN 'ratio' THEN '月均采购金额: ' || b::VARCHAR || ' / ' || s::VARCHAR || ' (<2)'
       END AS remark
FROM r"""
FILTER_LOOKBACK_SQL = """
SELECT order_id, line_no, company_id, seller_id, order_time, pay_amt, order_status FROM trade_lines
WHERE order_time > TIMESTAMP '2017-08-01 00:00:00'"""
REQUIRE_BOTH_SIDES_SQL = """
WITH recent AS (SELECT * FROM trade_lines WHERE order_time > TIMESTAMP '2017-08-01 00:00:00')
SELECT a.register_no, a.company_id,
  (SELECT count(*) FROM recent WHERE recent.company_id = a.company_id) AS purchase_lines,
  (SELECT count(*) FROM recent WHERE recent.seller_id = a.company_id) AS sale_lines,
  (SELECT count(*) FROM recent WHERE recent.company_id = a.company_id) > 0
    AND (SELECT count(*) FROM recent WHERE recent.seller_id = a.company_id) > 0 AS scorable
FROM credit_applications a"""
PARSE_CREDIT_RULES_SQL = r"""
WITH r AS (SELECT rule_id, trim(rule_def) AS d FROM credit_rules),
t AS (SELECT rule_id, d,
  rule_id = 'DateLimit' AND regexp_matches(d, '^(True|False)\|\d{4}-\d{1,2}-\d{1,2}$')
    AND try_strptime(regexp_extract(d, '\|(.*)$', 1), '%Y-%m-%d') IS NOT NULL AS is_date,
  rule_id IN ('BuyOrderYear', 'SaleOrderYear', 'BuyRules', 'SaleRules') AND regexp_matches(d, '^-?\d+$') AS is_int,
  rule_id IN ('BuyMonthAmount', 'SaleMonthAmount', 'SaleBuyAmountRatio')
    AND regexp_matches(d, '^(<=|>=|==|!=|<|>)\s*(-?\d+(\.\d+)?)$') AS is_cmp FROM r)
SELECT rule_id,
  CASE WHEN is_date THEN regexp_extract(d, '^(True|False)', 1) END AS flag_value,
  CASE WHEN is_date THEN try_strptime(regexp_extract(d, '\|(.*)$', 1), '%Y-%m-%d')::DATE END AS date_value,
  CASE WHEN is_cmp THEN regexp_extract(d, '^(<=|>=|==|!=|<|>)', 1) END AS comparator,
  CASE WHEN is_int THEN d::DOUBLE WHEN is_cmp THEN regexp_extract(d, '(-?\d+(\.\d+)?)$', 1)::DOUBLE END AS number_value,
  coalesce(is_date OR is_int OR is_cmp, FALSE) AS valid
FROM t"""
