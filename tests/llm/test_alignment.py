"""Token alignment against a plain double loop over token ends, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from creditlens.llm import alignment
from creditlens.llm.tokens import tokenizer_file

# Made-up texts: prose, scripts without spaces, marks that a tokenizer may treat as its own, odd white space.
TEXTS = ["The quick brown fox", "The quick brown fox", "the  quick\n\nbrown\tfox ", " leading", "año ñandú – 日本語の文章です",
         "<|endoftext|> <s> </s>", "x" * 700, "ab" * 2000 + "日" * 50, "", None, "\r\n", "\x00 ▁ 　", "ﬁne ① é", "e"]


def _tokens() -> tuple[Tokenizer, sentencepiece.SentencePieceProcessor]:
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def _plain(text: str | None, first, second, names: dict[int, bytes]) -> list[tuple[list[int], list[int]]]:
    """Groups of (first ids, second ids), found by comparing all ends."""
    if not text:
        return []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    pieces = [second.id_to_piece(i) for i in b]
    spelt = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
    if b"".join(spelt) != (" " + text).encode():
        return []
    ends_a = np.cumsum([len(names[i]) for i in a]).tolist()
    ends_b = np.cumsum([len(s) for s in spelt]).tolist()
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a[i:k], b[j:m]))
        i, j = k, m
    return groups


@pytest.mark.parametrize("frequent", [100_000, 3])
def test_alignment_matches_a_plain_count(spark, frequent):
    rng = random.Random(8)
    texts = TEXTS + [" ".join("".join(rng.choices("abcdeéñ", k=rng.randint(1, 9))) for _ in range(60)) for _ in range(10)]
    first, second = _tokens()
    paths = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    names = {i: token for token, i in alignment.Tokenizers(*paths).first._mergeable_ranks.items()}
    groups = [_plain(t, first, second, names) for t in texts]
    linked = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    docs_of = Counter(pair for links in linked for pair in links)
    most = {}
    for (x, _), n in docs_of.items():
        most[x] = max(n, most.get(x, 0))
    table = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    got = {r["doc_id"]: r for r in alignment.align_tokens(table, *paths, frequent=frequent).collect()}
    assert len(got) == len(texts)
    for i, (group, links) in enumerate(zip(groups, linked, strict=True)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in group)
        want = (sum(len(a) for a, _ in group), sum(len(b) for _, b in group), len(group), links.total(),
                sum(n for pair, n in links.items() if docs_of[pair] == most[pair[0]]),
                sum(n * docs_of[pair] for pair, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if group else "")
        assert tuple(got[i])[1:8] == want, texts[i]
        assert {(x["a"], x["b"]): x["times"] for x in got[i]["links"]} == links


def test_no_rows_and_repeated_ids(spark):
    paths = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    schema = "doc_id long, text string"
    assert alignment.align_tokens(spark.createDataFrame([], schema), *paths).isEmpty()
    odd = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (1, None)], schema)
    got = sorted((r["n_groups"], r["count_sum"]) for r in alignment.align_tokens(odd, *paths).collect())
    assert got == [(0, 0), (2, 6), (2, 6), (2, 6)]


def test_common_ends_from_any_guess():
    rng = np.random.default_rng(1)
    one, other = np.unique(rng.integers(0, 900, 90)), np.unique(rng.integers(0, 900, 400))
    for guess in (np.zeros(len(one), int), np.full(len(one), 5000), rng.integers(0, 400, len(one))):
        i, j = alignment.common_ends(one, other, guess)
        assert one[i].tolist() == other[j].tolist() == np.intersect1d(one, other).tolist()
