"""Benchmark passages in training texts, found through suffix arrays of the training words.

The texts of a task form a shard.  Its suffixes are sorted by the words that follow, and every
suffix of the benchmark is looked up among them by binary search: the suffixes that share its
next words stand side by side, and the neighbours of its place hold the longest verbatim match.
Only training suffixes that begin like a benchmark suffix can match one, so only those are sorted.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z, and are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.words import FOLDED_CODES, mix, run_hashes, spread, text_blocks
from creditlens.session import materialize
from creditlens.sources.tables import read_table

WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: What follows the last word of a training text and of a benchmark text; they never match.
TEXT_END, ITEM_END = np.uint64(0), np.uint64(2**64 - 1)
FILTER_BITS = 22

FOUND = ("row long, doc_id long, n_words long, longest int, spans array<struct<start: int, end: int>>, "
         "items array<string>")


def words_of(texts: pa.Array, end: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts, each text followed by `end`; and the number of words of each."""
    parts, counts = [], []
    for _, data, offsets in text_blocks(texts):
        words, starts = run_hashes(data, offsets, WORD_BYTES[data], FOLDED_CODES)
        bounds = np.searchsorted(starts, offsets)
        parts.append(np.insert(words, bounds[1:], end))
        counts.append(np.diff(bounds))
    return (np.concatenate([*parts, np.full(1, end)]), np.concatenate([np.zeros(0, np.int64), *counts]))


def common_words(one: np.ndarray, at: np.ndarray, other: np.ndarray, to: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words one[at:] and other[to:] share from their start, `most` at most."""
    shared = np.zeros(len(at), np.int64)
    live = np.flatnonzero(most > 0)
    while len(live):
        live = live[one[at[live] + shared[live]] == other[to[live] + shared[live]]]
        shared[live] += 1
        live = live[shared[live] < most[live]]
    return shared


def suffix_order(words: np.ndarray, starts: np.ndarray, depth: int, end: np.uint64) -> np.ndarray:
    """The suffixes that begin at `starts`, sorted by their first `depth` words."""
    order = starts[np.argsort(words[starts], kind="stable")]
    fresh = np.ones(len(order), bool)
    fresh[1:] = words[order[1:]] != words[order[:-1]]
    live = np.arange(len(order))
    for k in range(1, depth):
        # Only runs of suffixes that agree so far, and have not ended, are sorted further.
        run = np.cumsum(fresh[live]) - 1
        live = live[(np.bincount(run)[run] > 1) & (words[order[live] + k - 1] != end)] if len(live) else live
        if not len(live):
            break
        run = np.cumsum(fresh[live])
        order[live] = order[live][np.lexsort((words[order[live] + k], run))]
        following = words[order[live] + k]
        fresh[live[1:]] |= following[1:] != following[:-1]
    return order


class Benchmark:
    """The texts of one block of a benchmark, with their suffixes in sorted order."""

    def __init__(self, ids: pa.Array, texts: pa.Array, window: int):
        self.ids = ids
        self.words, counts = words_of(texts, ITEM_END)
        self.depth = int(counts.max(initial=0)) + 1
        item = np.repeat(np.arange(len(counts)), counts)
        first = np.cumsum(counts + 1) - counts - 1
        starts = np.arange(len(item)) + item
        self.starts = suffix_order(self.words, starts, self.depth, ITEM_END)
        item = item[np.searchsorted(starts, self.starts)]
        self.item, self.left = item, first[item] + counts[item] - self.starts
        # A window is `window` words, or the whole of a shorter text.
        self.width = np.minimum(window, counts[item])
        self.whole = self.left >= self.width
        self.head = min(3, int(self.width.min(initial=3)))
        self.begins = np.zeros(1 << FILTER_BITS, bool)
        self.begins[self.heads(self.words)[self.starts[self.whole]]] = True

    def heads(self, words: np.ndarray) -> np.ndarray:
        """A short hash of the first words of every suffix."""
        padded = np.append(words, np.zeros(self.head, np.uint64))
        total = np.zeros(len(words), np.uint64)
        for i in range(self.head):
            total = total * np.uint64(0x9E3779B97F4A7C15) + padded[i:i + len(words)]
        return (mix(total) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def places(self, words: np.ndarray, order: np.ndarray, chosen: np.ndarray, widths: np.ndarray, after: bool) -> np.ndarray:
        """How many of the sorted suffixes come before each chosen benchmark suffix.

        Only the first `widths` words are compared; suffixes that agree on them come before it
        if `after`.
        """
        starts = self.starts[chosen]
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(order))
        while len(live := np.flatnonzero(low < high)):
            middle = (low[live] + high[live]) // 2
            at, to = order[middle], starts[live]
            shared = common_words(words, at, self.words, to, widths[live])
            # Past the compared words the next ones do not count; both arrays end with a spare word.
            less = np.where(shared == widths[live], after, words[at + shared] < self.words[to + shared])
            low[live] = np.where(less, middle + 1, low[live])
            high[live] = np.where(less, high[live], middle)
        return low

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """Number of words, longest verbatim match, matched spans and matched items of each text."""
        words, counts = words_of(texts, TEXT_END)
        text_at = np.cumsum(counts + 1) - counts - 1
        starts = np.flatnonzero(self.begins[self.heads(words)[:-1]] & (words[:-1] != TEXT_END))
        order = suffix_order(words, starts, self.depth, TEXT_END)
        chosen = np.flatnonzero(self.whole)
        low, high = (self.places(words, order, chosen, self.width[chosen], after) for after in (False, True))
        chosen, low, high = chosen[high > low], low[high > low], high[high > low]

        # Words covered by any occurrence of any window; equal windows have the same place.
        _, once = np.unique(np.stack([low, self.width[chosen]]), axis=1, return_index=True)
        found = spread(low[once], high[once] - low[once])
        widths = np.repeat(self.width[chosen[once]], high[once] - low[once])
        change = (np.bincount(order[found], minlength=len(words) + 1)
                  - np.bincount(order[found] + widths, minlength=len(words) + 1))
        covered = np.cumsum(change)[:-1] > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]])))
        begin, end = edges[::2], edges[1::2]
        owner = np.searchsorted(text_at, begin, side="right") - 1
        spans = pa.StructArray.from_arrays([pa.array((edge - text_at[owner]).astype(np.int32)) for edge in (begin, end)],
                                           names=["start", "end"])

        # The benchmark suffixes nearest to a training suffix share the most words with it.
        longest = np.zeros(len(counts), np.int64)
        hits = np.unique(found)
        everyone = np.arange(len(self.starts))
        after = np.searchsorted(self.places(words, order, everyone, self.left + 1, True), hits, side="right")
        for near in (after - 1, after):
            near = np.clip(near, 0, len(everyone) - 1)
            shared = common_words(words, order[hits], self.words, self.starts[near], self.left[near])
            np.maximum.at(longest, np.searchsorted(text_at, order[hits], side="right") - 1, shared)

        places, one = np.unique(np.stack([low, high, self.item[chosen]]), axis=1, return_index=True)
        sizes = places[1] - places[0]
        holder = np.searchsorted(text_at, order[spread(places[0], sizes)], side="right") - 1
        both = np.unique(holder * len(self.ids) + np.repeat(places[2], sizes))
        bounds = np.searchsorted(both // max(len(self.ids), 1), np.arange(len(counts) + 1))
        items = self.ids.take(pa.array(both % max(len(self.ids), 1)))
        return (counts, longest.astype(np.int32),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)), spans),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), items))


def _merged(spans: str) -> F.Column:
    """Spans sorted and joined where they overlap or touch."""
    return F.expr(f"""aggregate(array_sort({spans}), cast(array() as array<struct<start: int, end: int>>), (done, s) ->
        if(size(done) > 0 and s.start <= element_at(done, -1).end,
           concat(slice(done, 1, size(done) - 1),
                  array(struct(element_at(done, -1).start as start, greatest(element_at(done, -1).end, s.end) as end))),
           concat(done, array(s))))""")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 32_000_000) -> DataFrame:
    """Find every run of `window` words of a benchmark text (item_id, text) in `docs` (doc_id, text).

    A benchmark text of fewer words, but not none, is searched as a whole.  Returns per row of
    `docs` doc_id, n_words, longest (words of its longest verbatim match, 0 without any), spans
    (stretches of words, numbered from 0, that such runs cover) and items (ids, as strings in
    order, of the benchmark texts found).

    A null text has no words.  Rows with a null or repeated doc_id are rows of their own.  A
    benchmark text without id is searched but not listed; those that share an id are listed once.
    Other columns are ignored.

    The benchmark reaches the tasks in blocks of about `block_bytes`, one search each; a text is
    never divided.  With several blocks the documents are saved once, so that all searches agree
    on their rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) + 1
    if blocks > 1:
        texts = materialize(texts, "texts")

    def search(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(
            Benchmark(part.column("item_id").combine_chunks(), part.column("text").combine_chunks(), window))

        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("doc_id"), *(pa.array(c) for c in shared.value.search(batch.column("text")))],
                    names=["row", "doc_id", "n_words", "longest", "spans", "items"])

        return texts.mapInArrow(searched, FOUND)

    found = reduce(DataFrame.unionByName, [search(block) for block in range(blocks)])
    if blocks > 1:
        found = found.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.max("longest").alias("longest"),
            F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
        found = found.withColumn("spans", _merged("spans"))
    return found.select("doc_id", "n_words", "longest", "spans",
                        F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark; all else about `docs` stays.

    Rows that share a doc_id go together, and rows without one stay.
    """
    hit = find_passages(docs, benchmark, window).where("longest > 0").select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, docs["doc_id"] == hit["_hit"], "left_anti")


def run_find_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the benchmark texts found."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
                        F.col("longest").alias("longest_match"))
