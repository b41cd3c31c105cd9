"""Hard negatives against a full comparison of all rows, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from creditlens.llm import negatives


def _expected(table, anchors, positives=5, count=3):
    rows = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, v, label, *_ in dict.fromkeys(
        (i, tuple(v) if v else None, label) for i, v, label, _ in table)
        if v and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, label, v in rows:
        if i not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if j != i and len(w) == len(v))
        for minus, j, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and -50 * minus <= -100 * s[0] <= -95 * minus][:count]
            out |= {(i, j, r + 1, k, -minus, -low) for r, (low, k, _) in enumerate(fit)}
    return out


@pytest.fixture(scope="module")
def table():
    """Clusters, copies with equal scores, negative scores, and rows that take no part."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 6))
    rows = base[rng.integers(0, 12, 500)] + rng.normal(size=(500, 6)) * 0.2
    rows[300:420] = rows[7]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6, [1.0, 2.0], [1.0, 2.5]]
    made = [(i, v.tolist(), int(rng.integers(0, 3)), "?") for i, v in enumerate(rows)]
    made += [(500 + i, v, i % 2, "?") for i, v in enumerate(odd)]
    return made + [made[3], (600, rows[0].tolist(), None, "?")]


@pytest.mark.parametrize(("page", "block"), [(8192, 2048), (90, 7)])
def test_negatives_match_a_full_comparison(spark, table, page, block):
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, code string").repartition(3)
    got = negatives.hard_negatives(vectors, "vec_id % 10 in (0, 6)", page=page, block=block).collect()
    want = _expected(table, {i for i, *_ in table if i % 10 in (0, 6)})
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_vectors_no_negatives(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert negatives.hard_negatives(spark.createDataFrame([], schema), "true").isEmpty()
    alone = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 1)], schema)
    assert negatives.hard_negatives(alone, "true").isEmpty()


def test_boxes_without_a_chance_are_not_opened():
    """Far clusters: a search scores only a small part of the vectors."""
    rng = np.random.default_rng(6)
    centres = np.eye(8) * 1000
    vectors = np.floor(centres[np.arange(8).repeat(512)] + rng.normal(size=(4096, 8)) * 5)
    tree = negatives.Tree(vectors, np.arange(4096), np.zeros(4096, np.int64))
    seen = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            seen.extend([key] if isinstance(key, slice) else [])
            return super().__getitem__(key)

    tree.vectors = tree.vectors.view(Counted)
    asked = negatives.Searches(vectors[:1], np.array([-1]), np.array([0]), np.array([-np.inf]), np.array([np.inf]))
    negatives.search(tree, asked, 5, True)
    assert 0 < len(seen) <= 4096 // negatives.LEAF // 4
