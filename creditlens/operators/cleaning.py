"""Cleaning: de-duplication, merged extracts, the credit whitelist, renames and recodes.

"Keep one row per key" is written as `max/min(struct(priority..., row))` in a
`groupBy`, which is deterministic (unlike `dropDuplicates`) and aggregates map-side,
so a key with millions of rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.dates import parse_timestamps
from creditlens.functions.text import has_test_marker


def keep_one_per_key(df: DataFrame, keys: list[str], order: list[Column], largest: bool = True) -> DataFrame:
    """One row per key: the row with the largest (or smallest) `order` tuple."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others])
    pick = F.max(packed) if largest else F.min(packed)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def active_whitelist(grants: DataFrame) -> DataFrame:
    """Active (status 0), signed (sign_status 0) grants, one per company with the highest limit.

    Ties go to the latest audit_time, then the greatest id_no.
    """
    kept = grants.where((F.col("status") == 0) & (F.col("sign_status") == 0))
    one = keep_one_per_key(kept.select("company_id", "id_no", "credit_limit", "audit_time"), ["company_id"],
                           [F.col("credit_limit"), F.col("audit_time"), F.col("id_no")], largest=True)
    return one.select("company_id", "id_no", "credit_limit", "audit_time")


def current_companies(merchants: DataFrame) -> DataFrame:
    """One company record per company_id, from its earliest batch (smallest batch_no).

    Rows of one company and batch are copies, so any of them is right; the smallest
    full row is taken to stay deterministic.
    """
    cols = [c for c in merchants.columns if c != "company_id"]
    return keep_one_per_key(merchants, ["company_id"], [F.col("batch_no")] + [F.col(c) for c in cols],
                            largest=False)


def company_records(merchants: DataFrame) -> DataFrame:
    """Current company records with register_time parsed (null when no layout matches)."""
    current = current_companies(merchants)
    return current.select(
        "company_id", "company_name", "city_name", "certificate_num", "legal_person", "legal_person_id",
        parse_timestamps("register_time").alias("register_time"), "batch_no",
        F.col("register_time").alias("register_time_text"))


def drop_test_accounts(df: DataFrame, name_col: str = "company_name") -> DataFrame:
    """Drop rows whose name contains the test-account marker; null names are kept."""
    return df.where(~has_test_marker(name_col))


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a batch are null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def rename_from_dictionary(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rename columns from a mapping; unknown names stay as they are."""
    return df.withColumnsRenamed({k: v for k, v in names.items() if k in df.columns})


def rename_from_table(df: DataFrame, names: DataFrame, old: str = "old_name", new: str = "new_name") -> DataFrame:
    """Rename columns from a two-column dictionary table (old name, new name).

    Only the entries of columns that `df` has are read; unknown names stay as they are.
    """
    rows = names.where(F.col(old).isin(df.columns)).select(old, new).distinct().collect()
    return rename_from_dictionary(df, {r[0]: r[1] for r in rows if r[0] is not None and r[1] is not None})


def recode(col, mapping: dict, keep_unmapped: bool = True) -> Column:
    """Code -> label via a literal map; unmapped codes are kept (or become null)."""
    c = F.col(col) if isinstance(col, str) else col
    m = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    looked = F.try_element_at(m, c)
    return F.coalesce(looked, c.cast("string")) if keep_unmapped else looked


def fill_missing(df: DataFrame, value, columns: list[str] | None = None) -> DataFrame:
    """Fill nulls (and NaN in doubles) with a value."""
    return df.fillna(value, subset=columns)


def extend_whitelist(grants: DataFrame, additions: DataFrame) -> DataFrame:
    """The active whitelist of a grant file, followed by additions exactly as they are."""
    columns = ["company_id", "id_no", "credit_limit", "audit_time"]
    return (active_whitelist(grants).select(*columns, F.lit(False).alias("added"))
            .unionByName(additions.select(*columns, F.lit(True).alias("added"))))
