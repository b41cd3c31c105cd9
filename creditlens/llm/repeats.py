"""Removing passages that repeat anywhere in a corpus, byte for byte.

A byte goes if it lies in a string of `length` bytes that also starts somewhere else.

1. Every such window has an anchor, the run of bytes in it with the smallest hash.  Equal
   windows have equal anchors, so windows that start one after another and share an anchor
   are handled together, as a stretch.  A stretch that occurs twice is repeated throughout.
2. Stretches that share an anchor but differ are compared through a Burrows-Wheeler
   transform of their texts, the anchor being one symbol.  Starting from single symbols,
   all intervals of equal strings are extended backward at once, breadth first.  The level at
   which two neighbours part is the length of their common prefix, so prefixes come out by
   increasing length, and the search stops at the window's length.  Where very many stretches
   share an anchor, the hashes of their single windows are counted instead, across all tasks.
3. The repeated windows of a document are joined and cut out of its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.words import BYTE_CODES, mix, text_blocks
from creditlens.session import materialize
from creditlens.sources.tables import read_table

#: Symbols whose transform is built at once.
BLOCK_SYMBOLS = 1 << 20
#: Differing stretches of one anchor that are compared in one task; larger groups are counted by window.
MOST_TOGETHER = 2000
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for blocks below 2 ** bits bytes."""
    size = (1 << bits) + 1
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of a block of texts into stretches.

    Returns arrays: the text, the first and last window start (within the block), the anchor's
    position and hash, and the hash of all bytes of the stretch.
    """
    bits = max(int(len(data)).bit_length(), 21)
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    up, down = _powers(bits)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    grams = mix((sums[anchor:] - sums[:-anchor]) * down[:len(data) - anchor + 1])
    low = np.uint64((1 << bits) - 1)
    least, reach, width = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, length - anchor + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    start = np.arange(len(least))
    text = np.searchsorted(offsets, start, side="right") - 1
    inside = start + length <= offsets[text + 1]
    start, text, at = start[inside], text[inside], (least[inside] & low).astype(np.int64)
    if not len(start):
        return text, start, start, at, grams[:0], grams[:0]
    new = np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1]))
    first, last, at = start[new], start[np.append(new[1:], True)], at[new]
    whole = mix((sums[last + length] - sums[first]) * down[first] + (last - first).astype(np.uint64))
    return text[new], first, last, at, grams[at], whole


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first `depth` symbols."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    reach = 1
    while True:
        key = rank * (len(rank) + 1)
        key[:-reach or None] += rank[reach:] + 1
        order = np.argsort(key, kind="stable")
        if reach * 2 >= depth:
            return order
        ranked = key[order]
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        reach *= 2
        if rank[order[-1]] == len(rank) - 1:
            return order


def repeated_strings(symbols: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of `length` symbols at each place occurs at another place too.

    Works on the Burrows-Wheeler transform.  `parts[i]` tells that the i-th suffix and the one
    before it differ within the current length.  Extending every interval backward by every
    symbol that precedes it puts, for each symbol, its suffixes in the order they had, and two
    neighbours of the new order part if an old boundary lay between them.
    """
    if len(symbols) < 2:
        return np.zeros(len(symbols), bool)
    order = suffix_order(symbols, length + 1)
    before = symbols[order - 1]
    extended = np.argsort(before, kind="stable")
    changes = np.append(True, before[extended][1:] != before[extended][:-1])
    parts = changes
    for _ in range(length - 1):
        interval = np.cumsum(parts, dtype=np.int32)[extended]
        parts = changes.copy()
        parts[1:] |= interval[1:] != interval[:-1]
    alone = parts & np.append(parts[1:], True)
    out = np.empty(len(symbols), bool)
    out[order] = ~alone
    return out


def compare_stretches(groups: np.ndarray, lefts: list[bytes], rights: list[bytes], width: int) -> list[np.ndarray]:
    """For stretches, by anchor group: which of their windows occur in another stretch too.

    A stretch is the bytes left and right of its anchor; a window has `width` symbols, one
    of them the anchor.  Each stretch ends with a symbol of its own, so no match runs on.
    """
    number = np.unique(groups, return_inverse=True)[1]
    parts, begins, at = [], [], 0
    for i, (left, right) in enumerate(zip(lefts, rights, strict=True)):
        parts += [np.frombuffer(left, np.uint8), [256 + number[i]], np.frombuffer(right, np.uint8),
                  [256 + len(groups) + i]]
        begins.append(at)
        at += len(left) + len(right) + 2
    again = repeated_strings(np.concatenate(parts).astype(np.int64), width)
    return [again[b:b + len(left) + len(right) + 2 - width]
            for b, left, right in zip(begins, lefts, rights, strict=True)]


def hash_windows(left: bytes, right: bytes, width: int) -> np.ndarray:
    """Hash of each window of a stretch, given the bytes left and right of its anchor.

    Windows with the same anchor are equal if their other bytes and the anchor's place are.
    """
    data = np.frombuffer(left + right, np.uint8)
    up, down = _powers(21)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    start = np.arange(len(data) + 2 - width)
    return mix((sums[start + width - 1] - sums[start]) * down[start] + mix((len(left) - start + 1).astype(np.uint64)))


def ranges(flags: np.ndarray) -> tuple[list[int], list[int]]:
    """First and last places of the runs of set flags."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) - 1).tolist()


def cut_ranges(text: bytes, starts: list[tuple[int, int]], length: int) -> tuple[bytes, int]:
    """Text without the windows that start in the given ranges, and how many runs went."""
    edges = np.zeros(len(text) + 1, np.int32)
    for first, last in starts:
        edges[first] += 1
        edges[last + length] -= 1
    gone = np.cumsum(edges[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), len(ranges(gone)[0])


def remove_repeats(docs: DataFrame, length: int = 400, anchor: int = 250,
                   most_together: int = MOST_TOGETHER) -> DataFrame:
    """Cut every repeated string of `length` bytes out of documents (`doc_id`, `text`).

    Returns doc_id, text_bytes (UTF-8, what is left), n_bytes (before), n_removed and n_spans
    (maximal removed runs).  Matches may overlap, never cross documents, and are judged on
    the input: all copies go, the first one too.  A null text counts as empty.  Document ids
    are distinct; other columns are ignored.  `most_together` bounds the work of a task and does
    not change the result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    width = length - anchor + 1

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_blocks(batch.column(1)):
                text, first, last, at, key, whole = stretches(data, offsets, length, anchor)
                begin = offsets[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row + text], pa.int64()), pa.array((first - begin).astype(np.int32)),
                     pa.array((last - begin).astype(np.int32)), pa.array((at - begin).astype(np.int32)),
                     pa.array(key.astype(np.int64)), pa.array(whole.astype(np.int64))],
                    names=["doc_id", "first", "last", "at", "anchor", "whole"])

    pieces = materialize(rows.mapInArrow(
        found, "doc_id long, first int, last int, at int, anchor long, whole long"), "stretches")
    kinds = (pieces.groupBy("anchor", "whole").agg(F.count("*").alias("times"),
                                                   F.min(F.struct("doc_id", "first", "last", "at")).alias("one"))
             .withColumn("kinds", F.count("*").over(Window.partitionBy("anchor")))
             .where("times > 1 or kinds > 1"))
    kinds = materialize(kinds, "stretch-kinds")

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data = text.encode()
                out += [{"anchor": w["anchor"], "whole": w["whole"], "left": data[w["first"]:w["at"]],
                         "right": data[w["at"] + anchor:w["last"] + length], "many": w["many"]} for w in wanted]
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [("anchor", pa.int64()), ("whole", pa.int64()), ("left", pa.binary()), ("right", pa.binary()),
                 ("many", pa.bool_())]))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                keys, wholes, lefts, rights = (c.slice(at, 1000) for c in batch.columns)
                found = [hash_windows(*sides, width) for sides in zip(lefts.to_pylist(), rights.to_pylist(), strict=True)]
                sizes = [len(f) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(keys.to_numpy(), sizes)), pa.array(np.repeat(wholes.to_numpy(), sizes)),
                     pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])),
                     pa.array(np.concatenate(found).astype(np.int64))], names=["anchor", "whole", "place", "window"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        schema = pa.schema([("anchor", pa.int64()), ("whole", pa.int64()), ("begin", pa.list_(pa.int32())),
                            ("end", pa.list_(pa.int32()))])

        def work() -> pa.RecordBatch:
            keys, wholes, lefts, rights = zip(*held, strict=True)
            again = [ranges(flags) for flags in compare_stretches(np.array(keys), lefts, rights, width)]
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(wholes, pa.int64()), pa.array([a[0] for a in again], schema[2].type),
                 pa.array([a[1] for a in again], schema[3].type)], schema=schema)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= BLOCK_SYMBOLS and row[0] != held[-1][0]:
                    yield work()
                    held, size = [], 0
                held.append(row)
                size += len(row[2]) + len(row[3]) + 2
        if held:
            yield work()

    many = F.col("kinds") > most_together
    wanted = (kinds.where("kinds > 1").select("anchor", "whole", "one.*", many.alias("many")).groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "whole", "first", "last", "at", "many")).alias("wanted")))
    sides = (rows.join(wanted, "doc_id").select("text", "wanted")
             .mapInArrow(sliced, "anchor long, whole long, left binary, right binary, many boolean"))
    counted = not kinds.where(many).isEmpty()
    if counted:
        sides = materialize(sides, "stretch-sides")
    partial = (sides.where("not many").drop("many").repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(compared, "anchor long, whole long, begin array<int>, end array<int>"))
    if counted:
        # Only windows that occur once lead back to their stretch, so a common one never gathers its stretches.
        alone = (sides.where("many").drop("many")
                 .mapInArrow(hashed, "anchor long, whole long, place int, window long")
                 .groupBy("anchor", "window").agg(F.count("*").alias("times"), F.min("whole").alias("whole"),
                                                  F.min("place").alias("place"))
                 .where("times = 1").groupBy("anchor", "whole").agg(F.collect_list("place").alias("alone")))
        partial = partial.unionByName(
            kinds.where(many & (F.col("times") == 1)).select("anchor", "whole", F.expr("one.last - one.first").alias("reach"))
            .join(alone, ["anchor", "whole"], "left")
            .withColumn("begin", F.expr("array_except(sequence(0, reach), coalesce(alone, cast(array() as array<int>)))"))
            .select("anchor", "whole", "begin", F.col("begin").alias("end")))
    partial = partial.where("size(begin) > 0")
    spans = (kinds.where("times > 1").select("anchor", "whole", F.lit(None).cast("array<int>").alias("begin"),
                                             F.lit(None).cast("array<int>").alias("end"))
             .unionByName(partial.join(kinds.where("times = 1").select("anchor", "whole"), ["anchor", "whole"])))
    hits = pieces.join(spans, ["anchor", "whole"]).select("doc_id", F.when(
        F.col("begin").isNull(), F.array(F.struct("first", "last"))).otherwise(F.zip_with(
            "begin", "end", lambda b, e: F.struct((F.col("first") + b).alias("first"), (F.col("first") + e).alias("last"))))
        .alias("starts"))
    gone = hits.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            left = [cut_ranges(t, [(s["first"], s["last"]) for s in starts], length) if starts else (t, 0)
                    for t, starts in zip(texts, batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([k for k, _ in left], pa.binary()),
                 pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([len(t) - len(k) for t, (k, _) in zip(texts, left, strict=True)], pa.int64()),
                 pa.array([n for _, n in left], pa.int64())],
                names=["doc_id", "text_bytes", "n_bytes", "n_removed", "n_spans"])

    return (rows.join(gone, "doc_id", "left").select("doc_id", "text", "starts")
            .mapInArrow(cut, "doc_id long, text_bytes binary, n_bytes long, n_removed long, n_spans long"))


def run_remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without strings of 400 bytes that occur more than once."""
    return (remove_repeats(read_table(spark, root, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text_bytes", 256).alias("kept_sha256")))
