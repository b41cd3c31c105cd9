"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts of up to `order` bytes.  A byte costs
-log2 p bits, where p comes from the longest context in which the language has seen it and
every longer context tried before charges its escape probability.  The statistics are
frozen, so a text's exact code length is a sum over its bytes, and the language with the
shortest code wins.

All languages share one trie of byte runs.  The cost of a run's last byte after its other
bytes is worked out for each language once, when the model is built, so scoring a text is
a few table look-ups per byte for all languages together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.words import text_blocks
from creditlens.sources.tables import read_table

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModel:
    """Frozen statistics: `steps[k][run, byte]` numbers the runs of k + 2 bytes.

    `costs[k][run]` are the bits of a run of k + 1 bytes' last byte after the others, and
    `escapes[k][run]` the bits of leaving that run as a context, one column per language.
    Run 0 of each length stands for every run that no language has.
    """

    languages: list[str]
    steps: list[np.ndarray]
    costs: list[np.ndarray]
    escapes: list[np.ndarray]


def _run_counts(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct byte runs of `length` (packed big-endian) in the texts, and their counts."""
    lead = b" " * (length - 1)
    data = np.frombuffer(b"".join(lead + t.lower().encode() for t in texts), np.uint8)
    ends = np.cumsum([len(t.lower().encode()) + length - 1 for t in texts])
    packed = np.zeros(max(len(data) - length + 1, 0), np.uint64)
    for i in range(length):
        packed = (packed << np.uint64(8)) | data[i:len(data) - length + 1 + i].astype(np.uint64)
    whole = np.ones(len(packed), bool)
    for back in range(1, length):
        crossing = ends[:-1] - back
        whole[crossing[(crossing >= 0) & (crossing < len(packed))]] = False
    return np.unique(packed[whole], return_counts=True)


def fit_language_model(samples: dict[str, list[str]], order: int = 4) -> LanguageModel:
    """Count every byte context of up to `order` bytes in each language's sample texts."""
    languages = sorted(samples)
    counts = [[_run_counts(samples[lang], k + 1) for lang in languages] for k in range(order + 1)]
    steps, costs, escapes = [], [], []
    runs = np.arange(256, dtype=np.uint64)
    shorter = np.full((1, len(languages)), 8.0)      # below every context: one of 256 bytes
    suffix_of = np.zeros(256, np.int64)
    context_of = np.zeros(256, np.int64)
    left = np.zeros((1, len(languages)))
    for k in range(order + 1):
        if k:
            found = np.unique(np.concatenate([c[0] for c in counts[k]] or [np.zeros(0, np.uint64)]))
            heads, tails = found >> np.uint64(8), found & np.uint64((1 << (8 * k)) - 1)
            step = np.zeros((len(runs) + (k > 1), 256), np.int32)
            place = np.searchsorted(runs, heads) + (k > 1)
            step[place, (found & np.uint64(255)).astype(np.int64)] = np.arange(1, len(found) + 1)
            steps.append(step)
            context_of, suffix_of = place, np.searchsorted(runs, tails) + (k > 1)
            runs, shorter, left = found, costs[-1], escapes[-1]
        cost = np.empty((len(runs), len(languages)))
        for j in range(len(languages)):
            seen, times = counts[k][j]
            n = np.zeros(len(runs))
            n[np.searchsorted(runs, seen)] = times
            total = np.bincount(context_of, n, minlength=len(left))
            kinds = np.bincount(context_of, n > 0, minlength=len(left))
            left[:, j] = np.where(total > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0.0)
            with np.errstate(divide="ignore"):
                cost[:, j] = np.where(n > 0, -np.log2(n / np.maximum(total + kinds, 1)[context_of]),
                                      left[context_of, j] + shorter[suffix_of, j])
        if k:
            cost = np.vstack([np.zeros((1, len(languages))), cost])
        costs.append(cost)
        escapes.append(np.zeros_like(cost))
    return LanguageModel(languages, steps, [c.astype(np.float32) for c in costs],
                         [e.astype(np.float32) for e in escapes])


def code_lengths(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits of each text under each language; `data` are lower-cased UTF-8 bytes."""
    order, texts = len(model.steps), len(offsets) - 1
    bits = np.zeros((texts, len(model.languages)))
    if not len(data):
        return bits
    # Every text begins after `order` spaces, as the samples did.
    sizes = np.diff(offsets)
    padded = np.full(len(data) + order * texts, 32, np.uint8)
    owner = np.repeat(np.arange(texts, dtype=np.int32), sizes)
    at = np.arange(len(data)) + (owner + 1) * order
    padded[at] = data
    levels = [padded.astype(np.int32)]
    for k, step in enumerate(model.steps):
        last = levels[-1][:-1]
        levels.append(step[last, padded[k + 1:]])
    # levels[k][i] is the run of k + 1 bytes that starts at i; a byte at p ends it at p - k.
    for low in range(0, len(at), 1 << 18):
        ends, own = at[low:low + (1 << 18)], owner[low:low + (1 << 18)]
        spent = np.zeros((len(ends), len(model.languages)), np.float32)
        rest = np.arange(len(ends))
        for k in range(order, -1, -1):
            run = levels[k][ends[rest] - k]
            known = run > 0 if k else np.ones(len(rest), bool)
            spent[rest[known]] += model.costs[k][run[known]]
            rest = rest[~known]
            if not len(rest):
                break
            spent[rest] += model.escapes[k - 1][levels[k - 1][ends[rest] - k]]
        for j in range(len(model.languages)):
            bits[:, j] += np.bincount(own, spent[:, j], minlength=texts)
    return bits


def sample_texts(docs: DataFrame, per_language: int, sample_bytes: int) -> dict[str, list[str]]:
    """Texts to learn from: for each language those with the smallest hashes of their ids.

    At most `per_language` texts and about `sample_bytes` bytes of each language reach the driver.
    """
    by_hash = Window.partitionBy("lang").orderBy("pick", "doc_id")
    first = (docs.where("lang is not null and text is not null")
             .select("doc_id", "lang", F.xxhash64("doc_id").alias("pick"), F.octet_length("text").alias("size"))
             .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= per_language)
             .withColumn("before", F.sum("size").over(by_hash) - F.col("size"))
             .where(F.col("before") < sample_bytes).select("doc_id"))
    rows = docs.join(F.broadcast(first), "doc_id").select("lang", "text").orderBy("lang", "text").collect()
    samples: dict[str, list[str]] = {}
    for lang, text in rows:
        samples.setdefault(lang, []).append(text)
    return samples


def predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text of an Arrow column."""
    lowered = [t and t.lower() for t in texts.to_pylist()]
    readable = np.array([bool(t and LETTER.search(t)) for t in lowered], bool)
    names = np.full(len(lowered), UNKNOWN, object)
    scores = np.zeros(len(lowered))
    if model.languages:
        for row, data, offsets in text_blocks(pa.array(lowered, pa.large_string())):
            bits = code_lengths(model, data, offsets)
            rows = slice(row, row + len(bits))
            names[rows] = np.array(model.languages, object)[bits.argmin(axis=1)]
            scores[rows] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
    names[~readable], scores[~readable] = UNKNOWN, 0.0
    return names, scores


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` of documents with columns `doc_id` and `text`.

    `score` is the winner's share of the probability the languages give the text.  A text
    that is null or has no letter gets `und` and 0; so does every text if the model knows
    no language.  Equal scores go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(shared.value, batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(predicted, "doc_id long, lang_pred string, score double"))


def held_out() -> F.Column:
    """Whether a document is kept back from learning: a quarter of all, by the hash of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def learn_languages(docs: DataFrame, per_language: int = 400, sample_bytes: int = 1_500_000,
                    order: int = 4) -> LanguageModel:
    """Fit the model on labelled documents that are not held out."""
    return fit_language_model(sample_texts(docs.where(~held_out()), per_language, sample_bytes), order)


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with the held-out quarter marked."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return (identify(docs, learn_languages(docs))
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score"))


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """Drop documents in no known language; fill in `lang` where it was missing.

    A document goes if its text is null or without letters, or if no language takes at least
    `least` of the probability.  Everything else about the kept rows stays as it is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(shared.value, batch.column(text))
            filled = pc.coalesce(batch.column(lang), pa.array(names, batch.column(lang).type))
            yield (batch.set_column(lang, batch.schema.field(lang), filled)
                   .filter(pa.array((names != UNKNOWN) & (scores >= least))))

    return docs.mapInArrow(kept, docs.schema)
