"""Preparing a text corpus for training, as a chain of stages over the documents table.

Each stage takes (spark, docs, root) and returns a DataFrame; all but the last return
documents again.  Every stage's result is written as Parquet to the shared checkpoint folder
and read back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditlens.llm import jaccard, language, mixing, packing, secrets
from creditlens.llm.tokens import tokenizer_file
from creditlens.session import materialize
from creditlens.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no known language; fill in missing languages."""
    return language.keep_identified(docs, language.learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows without an id cannot be told apart and stay; rows that share an id stay or go together.
    """
    later = jaccard.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask leaked credentials in the texts."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and thin out documents so that sources reach their target weights."""
    return mixing.repeat_to_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the mix and pack it into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage in turn to the documents under `root`."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"stage-{name}")
    return docs
