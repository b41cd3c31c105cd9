"""Quality rules whose cutoffs come from the corpus itself.

Fixed cutoffs misjudge languages and sources that differ from the one they were set for.
Here every language and source has its own, taken from mergeable quantile sketches of the
measures of its documents: far outside the middle half counts as an outlier.  A source's
sketches are merged into those of its language, and a document must lie outside both
fences to be dropped, so that small or uneven sources do not lose ordinary texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.words import SPACE, mix, run_hashes, text_blocks
from creditlens.session import materialize
from creditlens.sources.tables import read_table

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Measures of a document, and the least spread that their middle half is taken to have.
MEASURES = {
    "word_length": ("word_chars / n_words", 0.5),
    "symbols": ("n_symbols / n_words", 0.05),
    "repeated_lines": ("n_dup_lines / n_words", 0.02),
    "repeated_words": ("n_repeat_words / n_words", 0.1),
}


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs with their texts: how often each occurs in its text, and whether it is the first."""
    _, first, inverse, times = np.unique(mix(hashes ^ mix(owner.astype(np.uint64))), return_index=True,
                                         return_inverse=True, return_counts=True)
    return times[inverse], first[inverse] == np.arange(len(hashes))


def count_text(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The COUNTS of a block of texts, given as UTF-8 bytes and row offsets."""
    solid = ~SPACE[data]
    words, starts = run_hashes(data, offsets, solid)
    bounds = np.searchsorted(starts, offsets)
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    repeated = np.zeros(len(words) + 2, bool)
    if len(words) > 2:
        inside = np.flatnonzero(owner[2:] == owner[:-2])
        triples = mix(words[inside] + mix(words[inside + 1] + mix(words[inside + 2])))
        again = inside[_repeats(triples, owner[inside])[0] > 1]
        for i in range(3):
            repeated[again + i] = True

    lines, begins = run_hashes(data, offsets, data != 10)
    solid_before = np.concatenate([[0], np.cumsum(solid)])
    line_owner = np.searchsorted(offsets, begins, side="right") - 1
    ends = np.append(begins[1:], len(data))[:len(begins)]
    worded = solid_before[ends] > solid_before[begins]
    later = ~_repeats(lines[worded], line_owner[worded])[1]
    copies = np.bincount(line_owner[worded][later], minlength=len(counts))
    return [counts, _per_text(solid & (data & 0xC0 != 0x80), offsets), _per_text(SYMBOLS[data], offsets), copies,
            np.bincount(owner[repeated[:len(words)]], minlength=len(counts))]


def count_texts(docs: DataFrame) -> DataFrame:
    """Counts of each document (`doc_id`, `text`, `lang`, `source`), in place of its text.

    n_words; word_chars, the characters in words; n_symbols, the characters of #*$%&|<>;
    n_dup_lines, the lines with a word that equal an earlier line; and n_repeat_words, the
    words in three-word windows that occur at least twice.  A null text has none of them.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(3)):
                size = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(row, size) for i in range(3)]
                    + [pa.array(c, pa.int64()) for c in count_text(data, offsets)],
                    names=["doc_id", "lang", "source", *COUNTS])

    return (docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"),
                        F.col("text").cast("string"))
            .mapInArrow(counted, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)))


def apply_rules(counts: DataFrame, width: float = 3.0) -> DataFrame:
    """Add `base_failed` and `kept` to the result of `count_texts`.

    A document fails the base rules with fewer than 50 words, or with more than half of its words in repeated
    windows.  Of the others, one is dropped if any measure lies more than `width` times the
    spread of the middle half above (for word length also below) it, both within its language and source
    and within its language.  Null languages and sources form groups of their own.
    """
    judged = counts.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    measured = judged.withColumns({m: F.expr(f"if(n_words > 0, {rule}, null)") for m, (rule, _) in MEASURES.items()})
    passed = measured.where("not base_failed")
    by_source = passed.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    by_source = materialize(by_source, "quality-sketches")
    by_lang = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

    def fences(sketches: DataFrame, prefix: str, *keys: str) -> DataFrame:
        columns = []
        for m, (_, least) in MEASURES.items():
            low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
            spread = F.greatest(high - low, F.lit(least)) * width
            columns += [(low - spread).alias(f"{prefix}_{m}_low"), (high + spread).alias(f"{prefix}_{m}_high")]
        return sketches.select(*[F.col(k).alias(f"{prefix}_{k}") for k in keys], *columns)

    out = (measured.join(fences(by_source, "s", "lang", "source"),
                         F.expr("lang <=> s_lang and source <=> s_source"), "left")
           .join(fences(by_lang, "l", "lang"), F.expr("lang <=> l_lang"), "left"))
    outlier = " or ".join([f"{m} > greatest(s_{m}_high, l_{m}_high)" for m in MEASURES]
                          + ["word_length < least(s_word_length_low, l_word_length_low)"])
    return (out.withColumn("kept", F.expr(f"not base_failed and not coalesce({outlier}, false)"))
            .select(*judged.columns, "kept"))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    counts = materialize(count_texts(read_table(spark, root, "documents")), "quality-counts")
    return apply_rules(counts).select("doc_id", *COUNTS, "base_failed", "kept", "lang", "source")
