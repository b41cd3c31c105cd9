"""How the tokens of two tokenizers correspond over the same texts.

Both tokenizers cut the bytes of a text, so their tokens can be compared by where they end.
The shorter list of ends drives a galloping search in the longer one: from a first guess the
bracket doubles until it holds the value, then it is halved.  Ends found in both lists cut the
text into groups, each of a few tokens of either side that cover the same bytes; the tokens of a
group are linked.  How many documents hold a linked pair of ids, counted over the whole corpus,
tells which token of the second vocabulary stands most often for one of the first.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.tokens import tokenizer_file
from creditlens.llm.words import spread
from creditlens.session import materialize
from creditlens.sources.tables import read_table

#: How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts are aligned in blocks of about this many characters.
BLOCK = 1 << 19
#: Groups with more links than this are reduced to distinct ids before their links are written out.
LARGE = 1 << 12

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links array<struct<a int, b int, times int>>")


def common_ends(one: np.ndarray, other: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in `one` and in `other` of the values that both hold.

    Both increase strictly.  `guess` says for each value of `one`, the shorter list, where the
    search in `other` begins.
    """
    last = len(other) - 1
    low, high, step = np.clip(guess, 0, last), np.clip(guess, 0, last), 1
    moving = np.arange(len(one))
    while len(moving):
        down = (other[low[moving]] > one[moving]) & (low[moving] > 0)
        up = (other[high[moving]] < one[moving]) & (high[moving] < last)
        high[moving[down]] = low[moving[down]]
        low[moving[up]] = high[moving[up]]
        low[moving[down]] = np.maximum(low[moving[down]] - step, 0)
        high[moving[up]] = np.minimum(high[moving[up]] + step, last)
        moving, step = moving[down | up], step * 2
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        less = other[middle] < one[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < high[open_]]
    found = np.flatnonzero(other[low] == one) if len(other) else np.zeros(0, np.int64)
    return found, low[found]


class Tokenizers:
    """A byte-level vocabulary (first, a file of ranks) and a piece vocabulary (second)."""

    def __init__(self, first: str, second: str):
        with open(first, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        self.pieces = [self._bytes(i) for i in range(self.second.get_piece_size())]
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[list(ranks.values())] = [len(token) for token in ranks]
        self.sizes_b = np.array([len(piece) for piece in self.pieces], np.int64)
        # Ids as text, with the mark that follows inside a side of a group and at its end.
        self.names_a = self._names(len(self.sizes_a), "|")
        self.names_b = self._names(len(self.sizes_b), ";")

    def _bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    @staticmethod
    def _names(size: int, end: str) -> np.ndarray:
        return np.array([[f"{i}{mark}" for i in range(size)] for mark in (",", end)], dtype=object)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both sides; none where the second does not spell the text exactly."""
        a, b = [], []
        for text, ids in zip(texts, self.second.encode(texts, num_threads=1), strict=True):
            spaced = " " + text
            exact = bool(text) and b"".join(map(self.pieces.__getitem__, ids)) == spaced.encode()
            a.append(self.first.encode_ordinary(spaced) if exact else [])
            b.append(ids if exact else [])
        return a, b


@lru_cache(maxsize=1)
def worker_tokenizers(first: str, second: str) -> Tokenizers:
    """The tokenizers of this Python worker, loaded once."""
    return Tokenizers(first, second)


def group_links(a: np.ndarray, b: np.ndarray, starts_a: np.ndarray, sizes_a: np.ndarray, starts_b: np.ndarray,
                sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs (a + b) over all groups, and how often each is linked.

    The values of `a` and `b` are such that their sum tells both apart.  In a large group the
    tokens of either side are counted before they are paired.
    """
    links = sizes_a * sizes_b
    small = np.flatnonzero(links <= LARGE)
    # Each first token of a group meets the group's second tokens in turn.
    owner = np.repeat(small, sizes_a[small])
    pairs = np.repeat(a[spread(starts_a[small], sizes_a[small])], sizes_b[owner]) + b[spread(starts_b[owner], sizes_b[owner])]
    parts = [np.unique(pairs, return_counts=True)]
    for g in np.flatnonzero(links > LARGE):
        ids, n = np.unique(a[starts_a[g]:starts_a[g] + sizes_a[g]], return_counts=True)
        others, m = np.unique(b[starts_b[g]:starts_b[g] + sizes_b[g]], return_counts=True)
        parts.append((np.add.outer(ids, others).ravel(), np.outer(n, m).ravel()))
    if len(parts) == 1:
        return parts[0]
    pairs, times = (np.concatenate(column) for column in zip(*parts, strict=True))
    pairs, place = np.unique(pairs, return_inverse=True)
    return pairs, np.bincount(place, times).astype(np.int64)


def align_block(tokenizers: Tokenizers, texts: list[str]) -> list[np.ndarray | pa.Array]:
    """n_a, n_b, n_groups, n_links, groups_sha256 and links of each text."""
    ids_a, ids_b = tokenizers.encode(texts)
    n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (ids_a, ids_b))
    a, b = (np.fromiter(chain.from_iterable(side), np.int64, int(n.sum())) for side, n in ((ids_a, n_a), (ids_b, n_b)))
    # Both sides cover the same bytes of every text, so ends can run on from text to text.
    ends = [np.cumsum(tokenizers.sizes_a[a]), np.cumsum(tokenizers.sizes_b[b])]
    counts, sides = [n_a, n_b], [0, 1]
    if len(a) > len(b):
        sides = [1, 0]
    short, long = sides
    before = [np.cumsum(n) - n for n in counts]
    text_of = np.repeat(np.arange(len(texts)), counts[short])
    within = np.arange(len(ends[short])) - before[short][text_of]
    guess = before[long][text_of] + within * counts[long][text_of] // np.maximum(counts[short][text_of], 1)
    places = dict(zip(sides, common_ends(ends[short], ends[long], guess), strict=True))

    last_a, last_b = places[0], places[1]
    text_of = np.repeat(np.arange(len(texts)), n_a)[last_a]
    starts_a, starts_b = (np.concatenate([[0], last[:-1] + 1]).astype(np.int64)[:len(last)] for last in (last_a, last_b))
    sizes_a, sizes_b = last_a + 1 - starts_a, last_b + 1 - starts_b
    n_groups = np.bincount(text_of, minlength=len(texts))
    n_links = np.bincount(text_of, sizes_a * sizes_b, minlength=len(texts)).astype(np.int64)

    named = np.empty(len(a) + len(b), object)
    closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    closes_a[last_a] = closes_b[last_b] = 1
    named[np.arange(len(a)) + np.repeat(starts_b, sizes_a)] = tokenizers.names_a[closes_a, a]
    named[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = tokenizers.names_b[closes_b, b]
    named, bounds = named.tolist(), np.concatenate([[0], np.cumsum(n_a + n_b)])
    digests = [hashlib.sha256("".join(named[low:high])[:-1].encode()).hexdigest() if low < high else ""
               for low, high in zip(bounds[:-1], bounds[1:], strict=True)]

    width_a, width_b = len(tokenizers.sizes_a), len(tokenizers.sizes_b)
    keys, times = group_links((np.repeat(np.arange(len(texts)), n_a) * width_a + a) * width_b, b, starts_a, sizes_a,
                              starts_b, sizes_b)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * width_a * width_b)
    links = pa.StructArray.from_arrays(
        [pa.array(column.astype(np.int32)) for column in (keys // width_b % width_a, keys % width_b, times)],
        names=["a", "b", "times"])
    return [n_a, n_b, n_groups, n_links, pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), links)]


def text_runs(texts: list[str], limit: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts with about `limit` characters each; a text is never divided."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit or i == len(texts) - 1:
            yield start, i + 1
            start, size = i + 1, 0


def align_tokens(docs: DataFrame, first: str, second: str, frequent: int = 100_000) -> DataFrame:
    """Align the tokens of two vocabularies over every text of `docs` (doc_id, text).

    `first` is the path of a byte-level rank file, `second` that of a piece model.  Returns per
    row doc_id, n_a and n_b (tokens of either side), n_groups, n_links (linked token pairs),
    groups_sha256 (of the ids as `a1,a2|b1;a3|b2`), links (each linked pair of ids and how often
    the text links it), n_best (links to the id that most documents link to this first id, ties
    included) and count_sum (over all links, the number of documents that link this pair).

    A text that is null, empty, or not spelt exactly by the second vocabulary has no tokens: its
    counts are 0 and its digest is ''.  Rows with a null or repeated doc_id are rows of their
    own, and other columns are ignored.

    Pairs that documents link most often, `frequent` at most, are looked up in a broadcast
    table; the others are joined by shuffle, where none of them can be a hot key.
    """
    def aligned_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = worker_tokenizers(first, second)
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            for low, high in text_runs(texts):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row")[low:high], batch.column("doc_id")[low:high],
                     *(pa.array(column) for column in align_block(tokenizers, texts[low:high]))],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    aligned = materialize(texts.mapInArrow(aligned_texts, ALIGNED), "aligned-texts")
    links = aligned.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.count("*").alias("docs"))
    # One row per id of the first vocabulary.
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    counts = materialize(counts.join(F.broadcast(most), "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best")),
                         "linked-pairs")
    # No more than `frequent` pairs can each hold this share of all.
    share = counts.agg(F.ceil(F.sum("docs") / F.lit(frequent))).first()[0] or 1
    often, seldom = counts.where(F.col("docs") >= share), counts.where(F.col("docs") < share)
    rated = (links.join(F.broadcast(often), ["a", "b"])
             .unionByName(links.join(F.broadcast(often), ["a", "b"], "left_anti").join(seldom, ["a", "b"])))
    sums = rated.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                    F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256", "links")


def run_align_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token groups and links of all documents between a byte-level and a piece vocabulary."""
    docs = read_table(spark, root, "documents")
    return align_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")).drop("links")
