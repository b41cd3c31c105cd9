"""Ingestion jobs: raw order-line and company extracts into clean warehouse tables.

Order lines are de-duplicated (identical rows kept once) and written partitioned by
order month, so that reports reading a date range prune whole folders.  Lines
without an order time cannot be placed in a month; they form a partition of their own, the
quarantine, instead of being dropped.  New lines of a further extract are added to their
partitions; only where it has other versions of stored lines are partitions merged.  A
newer version replaces the older one wherever that is, so a line that changes month, gets its
date late or loses it stands in one place only.  Loading an extract twice, or several in
another order, gives the same table.

Company extracts arrive in overlapping batches; the current record of a company is
its row from the earliest batch, with the registration time parsed from whichever
of the known text layouts it uses.  Rows whose time text parses under no layout are
listed for review.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from creditlens.operators.cleaning import company_records
from creditlens.session import checkpoint_root, materialize
from creditlens.sources.tables import read_table

TRADE_LINE_COLUMNS = (
    "order_id", "line_no", "company_id", "buyer_name", "seller_id", "product_id", "product_name",
    "category", "unit_price", "order_num", "send_num", "receive_num", "order_time", "send_time",
    "receive_time", "discount_amt", "coupon_amt", "pay_amt", "order_status", "load_time",
)
COMPANY_COLUMNS = ("company_id", "company_name", "city_name", "certificate_num", "legal_person",
                   "legal_person_id", "register_time", "batch_no")

# Partition column of the clean line table.
MONTH_PARTITION = "order_month"
# Partition of the lines without an order time.
UNDATED = "undated"
LINE_KEY = ("order_id", "line_no")
# Date of the extract that a stored line comes from.
EXTRACT_DATE = "extract_date"


# Date of the warehouse's own extract.
EXTRACT_DAY = dt.date(2019, 8, 1)


@dataclass(frozen=True)
class IngestPaths:
    """Where an ingest wrote its table, and the rows that need a look."""

    table: str
    rejects: str


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at `path`, or None where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_versions(lines: DataFrame) -> DataFrame:
    """Each line once, with all values from its latest-dated extract.

    Rows without an order or line number cannot be told to be versions of each other; of them
    only identical ones count once.
    """
    others = [c for c in lines.columns if c not in (*LINE_KEY, EXTRACT_DATE)]
    unkeyed = F.when(F.col("order_id").isNull() | F.col("line_no").isNull(), F.struct(*others))
    newest = F.max(F.struct(EXTRACT_DATE, *others)).alias("newest")
    return lines.groupBy(*LINE_KEY, unkeyed.alias("_row")).agg(newest).select(*LINE_KEY, "newest.*")


def _months_shared(lines: DataFrame, others: DataFrame) -> set[str]:
    """The months of those lines that `others` has too."""
    shared = lines.select(MONTH_PARTITION, *LINE_KEY).join(others.select(*LINE_KEY), list(LINE_KEY), "left_semi")
    return {r[0] for r in shared.select(MONTH_PARTITION).distinct().collect()}


def write_trade_lines(raw: DataFrame, out_dir: str, extract_date: dt.date) -> IngestPaths:
    """Merge an extract into the line table, partitioned by order month, with undated lines apart.

    Where extracts share a line, all its values come from the latest-dated one, whatever the
    order in which they are loaded.  The key columns of the history tell where earlier versions
    stand.  Months without any, old or new, only get the extract's lines added; the others are
    read in full and written again, in one job that replaces them together at its end.  A
    partition that loses its last line is emptied afterwards.  If a run dies in between, loading
    the extract again mends the table.

    The lines written again are shuffled once, into ranges of order numbers: all versions of a line
    meet in a task, which also writes them, as one file per month.
    """
    spark = raw.sparkSession
    table = f"{out_dir.rstrip('/')}/trade_lines"
    month = F.coalesce(F.date_format("order_time", "yyyy-MM"), F.lit(UNDATED))
    lines = (raw.select(*TRADE_LINE_COLUMNS)
             .withColumn(EXTRACT_DATE, F.lit(extract_date)).withColumn(MONTH_PARTITION, month))
    schema = StructType([StructField(f.name, f.dataType) for f in lines.schema])
    before = _stored(spark, table, schema)
    touched = {UNDATED}
    if before is not None:
        unkeyed = F.when(F.col("order_id").isNull() | F.col("line_no").isNull(), F.col(MONTH_PARTITION))
        seen = Observation()
        lines = materialize(lines.observe(
            seen, F.min("order_id").alias("low"), F.max("order_id").alias("high"),
            F.collect_set(MONTH_PARTITION).alias("months"), F.collect_set(unkeyed).alias("unsure")), "extract")
        extract = seen.get
        # Files hold ranges of order numbers, so this range spares most of the history.
        standing = before.where(F.col("order_id").between(extract["low"], extract["high"])).select(MONTH_PARTITION, *LINE_KEY)
        touched |= {*extract["unsure"], *_months_shared(standing, lines)}
        if not touched.issuperset(extract["months"]):
            lines = materialize(latest_versions(lines.repartitionByRange(*LINE_KEY)), "extract-lines")
            touched |= _months_shared(lines.where(~F.col(MONTH_PARTITION).isin(*touched)), standing)
            again = F.col(MONTH_PARTITION).isin(*touched)
            lines.where(~again).write.mode("append").partitionBy(MONTH_PARTITION).parquet(table)
            lines = lines.where(again)
        lines = lines.unionByName(before.where(F.col(MONTH_PARTITION).isin(*touched)))
    written = Observation()
    ranges = lines.drop(MONTH_PARTITION).repartitionByRange(*LINE_KEY)
    (latest_versions(ranges).withColumn(MONTH_PARTITION, month)
     .observe(written, F.collect_set(MONTH_PARTITION).alias("months"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_PARTITION).parquet(table))
    nothing = spark.createDataFrame([], StructType([f for f in schema if f.name != MONTH_PARTITION]))
    for emptied in sorted(touched - set(written.get["months"])):
        nothing.write.mode("overwrite").parquet(f"{table}/{MONTH_PARTITION}={emptied}")
    return IngestPaths(table, f"{table}/{MONTH_PARTITION}={UNDATED}")


def read_order_months(spark: SparkSession, table: str) -> DataFrame:
    """The dated lines of the line table with the month each is filed under, as yyyy-MM."""
    lines = spark.read.parquet(table)
    return lines.where(F.col(MONTH_PARTITION) != UNDATED)


def read_clean_lines(spark: SparkSession, table: str) -> DataFrame:
    """The dated lines of the line table with their columns in stored order (partition column dropped)."""
    return read_order_months(spark, table).select(*TRADE_LINE_COLUMNS)


def unparsed_register_times(merchants: DataFrame) -> DataFrame:
    """Company rows whose non-empty register_time text matches none of the layouts."""
    records = company_records(merchants)
    text = F.trim(F.col("register_time_text"))
    return records.where(F.col("register_time").isNull() & text.isNotNull() & (text != "")).select(
        "company_id", "batch_no", F.col("register_time_text").alias("register_time"))


def write_company_extracts(merchants: DataFrame, out_dir: str) -> IngestPaths:
    """Write the current company table and the list of registration times that did not parse."""
    base = out_dir.rstrip("/")
    table, rejects = f"{base}/companies", f"{base}/companies_unparsed_register_time"
    company_records(merchants).select(*COMPANY_COLUMNS).write.mode("overwrite").parquet(table)
    unparsed_register_times(merchants).write.mode("overwrite").parquet(rejects)
    return IngestPaths(table, rejects)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def run_ingest_trade_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the order-line extract into a fresh clean table and read it back."""
    paths = write_trade_lines(read_table(spark, root, "trade_lines"), run_folder(spark, "ingest-lines"), EXTRACT_DAY)
    return read_clean_lines(spark, paths.table)


def run_ingest_company_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Merge the company extracts into a fresh current-company table and read it back."""
    paths = write_company_extracts(read_table(spark, root, "merchants"), run_folder(spark, "ingest-companies"))
    return spark.read.parquet(paths.table).select(*COMPANY_COLUMNS)


# ------------------------------------------------------- reference SQL ----
# DuckDB statements of what the ingest jobs return, over views named after the tables.

INGEST_TRADE_LINES_SQL = """
SELECT DISTINCT order_id, line_no, company_id, buyer_name, seller_id, product_id, product_name,
       category, unit_price, order_num, send_num, receive_num, order_time, send_time, receive_time,
       discount_amt, coupon_amt, pay_amt, order_status, load_time
FROM trade_lines WHERE order_time IS NOT NULL
"""

# Each layout is tried only when the whole trimmed text has its shape, in the order
# the parser tries them.
INGEST_COMPANY_EXTRACTS_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY batch_no) AS rn FROM merchants
), cur AS (
  SELECT *, nullif(trim(register_time), '') AS x FROM ranked WHERE rn = 1
)
SELECT company_id, company_name, city_name, certificate_num, legal_person, legal_person_id,
  COALESCE(
    CASE WHEN regexp_full_match(x, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(x, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(x, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(x, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(x, '\d{14}') THEN try_strptime(x, '%Y%m%d%H%M%S') END,
    CASE WHEN regexp_full_match(x, '\d{8}') THEN try_strptime(x, '%Y%m%d') END,
    CASE WHEN regexp_full_match(x, '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(x, '%Y/%m/%d') END,
    CASE WHEN regexp_full_match(x, '\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{1,2}')
         THEN try_strptime(x, '%Y/%m/%d %H:%M') END,
    CASE WHEN regexp_full_match(x, '\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(x, '%Y/%m/%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(x, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}')
         THEN try_strptime(x, '%Y-%m-%d %H:%M') END,
    CASE WHEN regexp_full_match(x, '\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}\.000\+08:00')
         THEN try_strptime(x, '%Y-%m-%dT%H:%M:%S.000+08:00') END,
    CASE WHEN regexp_full_match(x, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
         THEN try_strptime(x, '%m/%d/%Y %H:%M:%S') END
  ) AS register_time,
  batch_no
FROM cur
"""
