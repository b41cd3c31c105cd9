"""Sharding a table along a Hilbert curve over several of its columns.

Each column is quantised into cells of about equal row counts.  The Hilbert curve visits all
combinations of cells such that neighbours on the curve are neighbours in every column, so a
run of the curve spans a narrow range of each.  Rows are ordered by their place on the
curve and cut into runs of equal length: readers that filter on any of the columns can then
skip most files by their minimum and maximum values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.session import materialize
from creditlens.sources.tables import read_table

#: Rows of one cell are numbered in this many slices, since one cell may hold many rows.
SLICES = 64


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a point given by one cell number per dimension.

    The curve is built from reflected Gray codes: from the highest bit down, each step reads
    one bit of every dimension as a corner of the cube, turns it into the corner's rank along
    the curve, and carries the orientation of the smaller cube, an entry corner and a main axis, on.
    """
    n = len(cells)
    size = 1 << n

    def turn_right(x: int, by: int) -> int:
        return ((x >> by) | (x << (n - by))) & (size - 1) if by else x

    def trailing_ones(x: int) -> int:
        return (x ^ (x + 1)).bit_length() - 1

    ranks = {i ^ (i >> 1): i for i in range(size)}
    next_rank, next_state = [], []
    for state in range(size * n):
        entry, axis = divmod(state, n)
        for corner in range(size):
            rank = ranks[turn_right(corner ^ entry, (axis + 1) % n)]
            first = 0 if rank == 0 else (2 * ((rank - 1) // 2)) ^ (2 * ((rank - 1) // 2) >> 1)
            step = 0 if rank == 0 else trailing_ones(rank - 1 if rank % 2 == 0 else rank) % n
            turned = turn_right(first, n - (axis + 1) % n) if (axis + 1) % n else first
            next_rank.append(rank)
            next_state.append((entry ^ turned) * n + (axis + step + 1) % n)
    ranks_of, states_of = F.array(*map(F.lit, next_rank)), F.array(*map(F.lit, next_state))

    def descend(seen: Column, bit: Column) -> Column:
        corner = reduce(lambda x, y: x + y, [
            (F.floor(cell / F.pow(F.lit(2), bit)) % 2).cast("int") * (1 << d) for d, cell in enumerate(cells)])
        at = seen["state"] * size + corner
        return F.struct((seen["place"] * size + F.get(ranks_of, at)).alias("place"), F.get(states_of, at).alias("state"))

    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).alias("state"))
    return F.aggregate(F.array(*map(F.lit, range(bits - 1, -1, -1))), start, descend)["place"]


def text_cuts(rows: DataFrame, column: str, cells: int) -> list[str]:
    """Values that cut a text column into cells of about equal row counts, by order of the whole text.

    Distinct values are counted and added up range by range, so no task sees all of them.
    """
    counts = materialize(rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
                         .agg(F.count("*").alias("held")).repartitionByRange("value")
                         .select("value", "held", F.spark_partition_id().alias("range")), "text-counts")
    # One row per range, of which there are at most `spark.sql.shuffle.partitions`.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (counts.groupBy("range").agg(F.sum("held").alias("in_range"))
              .withColumns({"before": F.coalesce(F.sum("in_range").over(earlier), F.lit(0)),
                            "total": F.sum("in_range").over(Window.partitionBy())}))
    upto = F.sum("held").over(Window.partitionBy("range").orderBy("value")) + F.col("before")
    return [r["value"] for r in counts.join(F.broadcast(ranges), "range").withColumn("upto", upto)
            .where(f"upto * {cells} div total > (upto - held) * {cells} div total and upto < total")
            .select("value").collect()]


def cell_of(value: Column, cuts: list[float] | list[str]) -> Column:
    """How many of the distinct cuts lie below the value; 0 for null."""
    return reduce(lambda x, y: x + y, [F.coalesce((value > c).cast("int"), F.lit(0)) for c in sorted(set(cuts))], F.lit(0))


def shard_rows(rows: DataFrame, dimensions: list[str], shards: int, key: str, bits: int = 4) -> DataFrame:
    """Add `shard` and `slot` (gapless from 0 in each shard) to every row.

    Shards are runs of the Hilbert curve over `dimensions` and hold equally many rows, give
    or take one.  Rows of one cell are ordered by a hash of `key`, then by `key`.  A null
    lies in the lowest cell of its dimension; repeated rows take a slot each.  `rows` is
    read once more per text dimension and twice besides, so save it first if it is costly.
    """
    kinds = dict(rows.dtypes)
    marks = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = [d for d in dimensions if kinds[d] != "string"]
    found = rows.agg(F.count("*"), *[F.percentile_approx(F.col(d).cast("double"), marks, 10_000) for d in numbers]).first()
    cuts = dict(zip(numbers, found[1:], strict=True))
    cells = [cell_of(F.col(d), text_cuts(rows, d, 1 << bits)) if kinds[d] == "string"
             else cell_of(F.col(d).cast("double"), cuts[d] or []) for d in dimensions]
    names = [f"_cell{i}" for i in range(len(dimensions))]
    sliced = rows.withColumns(dict(zip(names, cells, strict=True))).withColumn(
        "_slice", F.pmod(F.xxhash64(key), F.lit(SLICES)).cast("int"))

    held = sliced.groupBy(*names, "_slice").agg(F.count("*").alias("_held"))
    # One row per cell: at most 2 ** (bits * dimensions), whatever the size of the table.
    along = Window.orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    curve = (held.groupBy(*names).agg(F.sum("_held").alias("_in_cell"))
             .withColumn("_place", hilbert_index([F.col(n) for n in names], bits))
             .withColumn("_begun", F.coalesce(F.sum("_in_cell").over(along), F.lit(0)))
             .withColumn("_total", F.sum("_in_cell").over(Window.partitionBy())))
    earlier = Window.partitionBy(*names).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    begun = (held.withColumn("_before", F.coalesce(F.sum("_held").over(earlier), F.lit(0)))
             .join(F.broadcast(curve), names)
             .select(*names, "_slice", (F.col("_begun") + F.col("_before")).alias("_first"), "_total"))
    line = Window.partitionBy(*names, "_slice").orderBy(key)
    return (sliced.withColumn("_turn", F.row_number().over(line) - 1).join(begun, [*names, "_slice"])
            .withColumn("_rank", F.col("_first") + F.col("_turn"))
            .withColumn("shard", F.expr(f"int(_rank * {shards} div _total)"))
            .withColumn("slot", F.expr(f"_rank - (shard * _total + {shards - 1}) div {shards}"))
            .select(*rows.columns, "shard", "slot"))


def run_shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards by source, language and size, with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = materialize(read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"), "source", "lang"), "shard-rows")
    return (shard_rows(rows, ["source", "lang", "size"], 8, "doc_id")
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "source", "lang"))
