"""Packing token sequences of limited length with little waste.

The lengths of all pieces form a histogram of at most `capacity` bars.  Packing it is a linear
program over configurations, the ways to fill one sequence.  Multiplicative weights solve
it: a length's worth falls exponentially as its demand is covered, and the next configurations
are the most valuable ones at the current worths, found by a knapsack over the capacity.  Each
is used a whole number of times, until all pieces are placed.  All of this works on the
histogram alone; the pieces then look up their places by their rank among pieces of the same
length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.tokens import tokenizer_file, worker_encoder
from creditlens.session import materialize
from creditlens.sources.tables import read_table

#: Pieces of one length are ranked in this many slices, since one length may be very common.
SLICES = 256


def filling_values(worth: np.ndarray) -> np.ndarray:
    """Value of the best filling of every room up to the capacity; lengths without worth are not used."""
    lengths = np.flatnonzero(worth > 0)
    values, best = worth[lengths], np.zeros(len(worth))
    for room, fit in enumerate(np.searchsorted(lengths, np.arange(len(worth)), side="right")):
        if fit:
            best[room] = (values[:fit] + best[room - lengths[:fit]]).max()
    return best


def least_sequences(demand: np.ndarray) -> int:
    """Lower bound of the program: no packing of these pieces needs fewer sequences.

    If no filling of a sequence is worth more than 1, the worth of all pieces together is such a
    bound.  A worth is the length itself, but pieces that leave less than `small` count as a whole
    sequence and pieces below `small` as nothing.
    """
    capacity = len(demand) - 1
    length = np.arange(capacity + 1)
    least = 0
    for small in (0, capacity // 8, capacity // 4, capacity // 2):
        worth = np.where(length > capacity - small, capacity, np.where(length < small, 0, length)).astype(float)
        best = filling_values(worth)[capacity]
        least = max(least, int(np.ceil((worth * demand).sum() / best - 1e-6)))
    return least


def solve_configurations(demand: np.ndarray) -> list[tuple[list[int], int]]:
    """Configurations and how many sequences get each; together they hold every piece.

    A round works out the value of every room once and then fills a sequence around each length
    still there, longest first, as long pieces are the hardest to place.  A configuration is used
    until one of its lengths runs out.  One that falls short of its value, because others took
    what it needed, waits for the next round's values.  The first of a round never waits, so
    every round uses up a length.
    """
    capacity = len(demand) - 1
    left = demand.astype(np.int64)
    size = np.arange(capacity + 1) / capacity
    size *= 1 + size / capacity

    def worth_of(length: np.ndarray | int) -> np.ndarray:
        # Long and scarcely covered lengths are worth more, by less than one id a sequence each,
        # so that a full sequence is preferred to one with a gap.
        covered = 1 - left[length] / np.maximum(demand[length], 1)
        return np.where(left[length] > 0, size[length] * np.exp(-covered / capacity), -np.inf)

    chosen = []
    while left.any():
        price = worth_of(np.arange(capacity + 1))
        best, worth, first = filling_values(price), price.copy(), True
        for longest in np.flatnonzero(left)[::-1].tolist():
            if not left[longest]:
                continue
            filling, held, room, length = [], Counter(), capacity, longest
            while True:
                filling.append(length)
                held[length] += 1
                room -= length
                if held[length] == left[length]:
                    worth[length] = -np.inf
                values = worth[room:0:-1] + best[:room]
                if not room or values.max() == -np.inf:
                    break
                length = room - int(values.argmax())
            value = sum(price[n] * times for n, times in held.items())
            if first or value >= price[longest] + best[capacity - longest] - 1.5 / capacity:
                count = min(int(left[n]) // times for n, times in held.items())
                for n, times in held.items():
                    left[n] -= times * count
                chosen.append((filling, count))
                first = False
            for n in held:
                worth[n] = worth_of(n)
    return chosen


def plan_sequences(demand: np.ndarray) -> np.ndarray:
    """Place every piece of a length histogram.

    Returns rows (length, first rank, first sequence, sequences, offset), sorted: the pieces of
    `length` with ranks from `first rank` on go to `sequences` consecutive sequences,
    at `offset` each.  The number of rows depends on the capacity, not on the pieces.
    """
    rank = [0] * len(demand)
    rows: list[tuple[int, int, int, int, int]] = []
    used = 0
    for filling, count in solve_configurations(demand):
        offset = 0
        for length in filling:
            rows.append((length, rank[length], used, count, offset))
            rank[length] += count
            offset += length
        used += count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token pieces of each text: doc_id, piece, start, length and the checksum of its ids.

    Every text is encoded whole and `end_id` follows; a null text counts as empty.  Only a
    text longer than `capacity` is cut.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, step = worker_encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encoder.encode(text) + end
                rows += [(doc_id, at // step, at // 4, min(step, len(ids) - at) // 4, zlib.crc32(ids[at:at + step]))
                         for at in range(0, len(ids), step)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long"))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with columns doc_id, piece and length.

    Lengths lie between 1 and `capacity`.  Pieces of equal length are interchangeable and are
    ranked by id; repeated rows get places of their own.  `least_sequences`, the same in every row,
    says how many sequences any packing of the pieces needs.
    """
    spark = pieces.sparkSession
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES)).cast("int"))
    held = sliced.groupBy("length", "slice").agg(F.count("*").alias("held"))
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in held.groupBy("length").agg(F.sum("held")).collect():
        demand[length] = count
    plan = plan_sequences(demand)
    shared = spark.sparkContext.broadcast(plan)

    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begun = held.select("length", "slice", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("begun"))
    ranked = (sliced.withColumn("rank", F.row_number().over(
                  Window.partitionBy("length", "slice").orderBy("doc_id", "piece")) - 1)
              .join(begun, ["length", "slice"])
              .withColumn("rank", F.col("rank") + F.col("begun")).select(*pieces.columns, "rank"))
    names = pieces.columns
    length_at = names.index("length")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shared.value
        keys = rows[:, 0] * (1 << 48) + rows[:, 1]
        for batch in batches:
            rank = batch.column(len(names)).to_numpy()
            row = np.searchsorted(keys, batch.column(length_at).to_numpy() * (1 << 48) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(rows[row, 2] + rank - rows[row, 1]), pa.array(rows[row, 4])],
                names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"{name} {kind}" for name, kind in ranked.drop("rank").dtypes)
    return (ranked.mapInArrow(placed, schema + ", sequence_id long, offset long")
            .withColumn("least_sequences", F.lit(least_sequences(demand)).cast("long")))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Tokenise documents (`doc_id`, `text`) and pack them into sequences of `capacity` ids.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset and the lower bound
    least_sequences per piece; the pieces of a sequence follow each other without gaps.  Other columns are ignored.
    """
    pieces = materialize(cut_pieces(docs, tokenizer, end_id, capacity), "pieces")
    return pack(pieces, capacity)


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 4096 ids."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
