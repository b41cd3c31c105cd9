"""Feature records for a prediction service: a trailing activity vector per application.

A feature record holds a list of instances, each with named array features.  The
vector computed here (finished lines on each of the N days before an application)
is set on the first instance of the application's record, and the record is wrapped
in the request envelope the service expects.  All of it is column expressions over
nested types: the per-application vector is assembled from at most N day counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.indicators import FINISHED

# Envelope fields of a prediction request.
MODEL_NAME = "default"


def trailing_daily_counts(lines: DataFrame, applications: DataFrame, days: int = 30,
                          out: str = "values") -> DataFrame:
    """Per application: finished lines of its company on each of the `days` days before it applied.

    Element 0 is the earliest day, element days-1 the day before the application;
    days without lines are 0.  Output: register_no, out (array<bigint>).
    """
    apps = applications.select("register_no", "company_id", F.to_date("apply_time").alias("_apply_day"))
    fin = lines.where((F.col("order_status") == FINISHED) & F.col("order_time").isNotNull()).select(
        "company_id", F.to_date("order_time").alias("_day"))
    # Lines become one row per company and day before they meet the applications.
    daily = fin.groupBy("company_id", "_day").agg(F.count("*").alias("_c"))
    idx = F.datediff(F.col("_day"), F.col("_apply_day")) + F.lit(days)
    hits = (daily.join(apps, "company_id")
                 .where((F.col("_day") < F.col("_apply_day")) & (F.col("_day") >= F.date_sub("_apply_day", days)))
                 .groupBy("register_no", idx.alias("_i")).agg(F.sum("_c").alias("_n")))
    # At most `days` entries per application.
    per_app = hits.groupBy("register_no").agg(
        F.map_from_entries(F.collect_list(F.struct("_i", "_n"))).alias("_m"))
    full = apps.select("register_no").join(per_app, "register_no", "left")
    vector = F.transform(F.sequence(F.lit(0), F.lit(days - 1)),
                         lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0).cast("long")))
    return full.select("register_no", vector.alias(out))


def patch_first_instance(instances: Column, field: str, values: Column) -> Column:
    """Set rawFeatures.<field> of the first instance to `values`; other instances are unchanged."""
    return F.transform(instances, lambda x, i: F.when(i == 0, x.withField(f"rawFeatures.{field}", values))
                       .otherwise(x))


def request_envelope(record: Column) -> Column:
    """{"model_name": ..., "data": {"input": record, "is_traing": null}} as a struct."""
    return F.struct(F.lit(MODEL_NAME).alias("model_name"),
                    F.struct(record.alias("input"), F.lit(None).cast("boolean").alias("is_traing")).alias("data"))


def patch_feature_records(records: DataFrame, values: DataFrame, key: str = "register_no",
                          field: str = "v_30") -> DataFrame:
    """Patch each record's first instance with its vector and serialise the request.

    `records` has (key, rawInstances); `values` has (key, values).  Output: key, the
    patched record and the request as JSON text.
    """
    joined = records.join(values, key, "left")
    patched = F.struct(patch_first_instance(F.col("rawInstances"), field, F.col("values")).alias("rawInstances"))
    return joined.select(key, patched.alias("record"),
                         F.to_json(request_envelope(patched), {"ignoreNullFields": "false"}).alias("request"))
