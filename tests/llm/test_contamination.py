"""Benchmark passages in documents against a plain comparison of all windows, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from creditlens.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


@pytest.fixture(scope="module")
def tables():
    """Documents with whole and partial passages, copies, passages that run together, and odd rows."""
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcé7", k=rng.randint(1, 4))) for _ in range(60)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [prose(rng.randint(12, 40)) for _ in range(30)]
    items += [items[0], items[1] + " and more", "Alpha beta", "solo", "", None, "?!", " ".join(["ha"] * 14)]
    texts = [prose(rng.randint(0, 200)) for _ in range(60)]
    for i, item in enumerate(items[:25]):
        words = item.split()
        cut = words[rng.randint(0, 4):len(words) - rng.randint(0, 3)]
        texts[i] = f"{texts[i]}, {', '.join(cut).upper()}! {items[i + 1]} {texts[i][:30]}"
    texts += texts[:8] + [items[3]] * 40 + ["ALPHA\nBeta.", "alpha gamma beta", "so solo", "ha " * 50, None, "", "…", "x" * 5000]
    return texts, items


@pytest.mark.parametrize("block_bytes", [32_000_000, 900])
def test_passages_match_all_windows(spark, tables, block_bytes):
    texts, items = tables
    windows: dict[tuple[str, ...], set[int]] = {}
    for k, item in enumerate(items):
        words = _words(item)
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(k)
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r["doc_id"]: r for r in contamination.find_passages(docs, bench, block_bytes=block_bytes).collect()}
    assert len(got) == len(texts)
    spelt = [" " + " ".join(_words(item)) + " " for item in items]
    for i, text in enumerate(texts):
        words, hit, found = _words(text), set(), set()
        for window, owners in windows.items():
            for j in range(len(words) - len(window) + 1):
                if tuple(words[j:j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    found |= owners
        row = got[i]
        assert row["n_words"] == len(words)
        assert {j for s in row["spans"] for j in range(s["start"], s["end"])} == hit
        assert row["items"] == sorted(map(str, found))
        longest = 0
        for j in hit:
            while any(" " + " ".join(words[j:j + longest + 1]) + " " in s for s in spelt) and j + longest < len(words):
                longest += 1
        assert row["longest"] == longest


def test_contaminated_documents_go_and_others_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"so {passage}", "a"), (2, "clean text", "b"), (None, "clean too", "c"), (2, "clean text", "b")],
                                 "doc_id long, text string, items string")
    bench = spark.createDataFrame([(7, passage), (None, "eleven")], "item_id long, text string")
    kept = contamination.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r["items"] for r in kept.collect()) == ["b", "b", "c"]
    found = contamination.find_passages(docs, bench).where("doc_id = 1").first()
    assert found["items"] == ["7"] and found["longest"] == 11
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.remove_contaminated(docs, none).count() == 4
    assert contamination.find_passages(docs.limit(0), bench).isEmpty()
