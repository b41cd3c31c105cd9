"""The corpus pipeline, stage by stage, over a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from creditlens.session import materialize


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    sample = docs.where("lang is not null and length(text) > 400").orderBy("doc_id").limit(1).first()
    # Made-up rows: a copy, a near copy, a document without id, prose about a password, a leaked key, and no text.
    words = sample["text"].split()
    prose = " ".join(reversed(words)) + " Set password: required here. It is required reading."
    added = [(90001, sample["text"]), (90002, sample["text"] + " end"), (None, sample["text"][::-1]), (90003, prose),
             (90004, f'{" ".join(words[::2])} token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"'), (90005, None), (90006, "12 34 !")]
    rows = spark.createDataFrame([(i, t, sample["lang"], sample["source"], len(t or "")) for i, t in added], docs.schema)
    docs = docs.unionByName(rows)
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_root), name)
        seen[name] = docs
    language, unique, clean, mix = (seen[s] for s in ("language", "near_duplicates", "secrets", "mix"))
    assert all(s.columns == rows.columns for s in (language, unique, clean, mix))
    ids = {r[0] for r in language.select("doc_id").collect()}
    assert ids >= {None, 90001, 90002, 90003, 90004} and not ids & {90005, 90006}
    left = {r[0] for r in unique.select("doc_id").collect()}
    assert left >= {None, sample["doc_id"], 90003} and not left & {90001, 90002}
    text = dict(clean.where("doc_id >= 90003").select("doc_id", "text").collect())
    assert text[90003] == prose and text[90004].endswith('token = "[removed]"')
    assert clean.count() == unique.count() and 0 < mix.count() <= 3 * clean.count()
    packed = seen["pack"].groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert packed.agg(F.max("n")).first()[0] <= 4096
