"""Class bigrams: base scores against direct counts, classes against planted ones."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from wardstar.llm.brown import exchange_classes, score_texts, tokens


def likelihood(table, of, classes):
    member = np.eye(classes)[of]
    joint = member.T @ table @ member

    def f(x):
        return (x[x > 0] * np.log(x[x > 0])).sum()

    return f(joint) - f(joint.sum(0)) - f(joint.sum(1))


def test_exchange_finds_words_that_follow_each_other():
    rnd = np.random.default_rng(3)
    kind = rnd.integers(0, 3, 60)
    table = rnd.poisson(np.where(kind[:, None] == kind[None, :], 9.0, 0.3))
    of = exchange_classes(table, 3)
    assert len({(a, b) for a, b in zip(kind, of)}) == 3
    # No single move improves the result.
    best = likelihood(table, of, 3)
    for w in range(60):
        for k in range(3):
            moved = of.copy()
            moved[w] = k
            assert likelihood(table, moved, 3) <= best + 1e-6


def test_exchange_counts_a_frequent_word_beside_itself():
    table = np.array([[0, 31, 33, 3], [33, 33, 0, 0], [35, 0, 0, 0], [0, 2, 2, 0]]) * 100
    assert len(set(exchange_classes(table, 4))) == 4  # words that differ are best apart


@pytest.mark.parametrize("head_words", [5, 60_000])
def test_scores_match_direct_counts(spark, corpus, head_words):
    rnd = random.Random(9)
    kinds = [[f"{a}{i}{e}" for i in range(30)] for a, e in (("x", "ing"), ("y", "ung"))]
    rows = [(i, " ".join(rnd.choices(rnd.choice(kinds), k=rnd.randrange(1, 60)))) for i in range(250)]
    rows += [(900, None), (901, ""), (902, "UNSEENing \x0b X1ING"), (None, "x1ing"), (3, rows[3][1])]
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    count = Counter(t for i, x in rows if not held[i] for t in tokens((x or "").encode()))
    n, v = sum(count.values()), len(count)
    got = score_texts(corpus(rows), head_words=head_words, classes=4).collect()
    assert len(got) == len(rows)
    gain = 0
    for r in got:
        words = tokens((dict(rows)[r["doc_id"]] or "").encode())
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held[r["doc_id"]], len(words), n)
        assert r["n_known"] == sum(w in count for w in words)
        assert r["base_score"] == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in words))
        assert r["score"] <= 0
        gain += (r["score"] - r["base_score"]) * r["held_out"]
    assert gain > 0
    assert score_texts(corpus(rows).limit(0)).count() == 0
    assert score_texts(corpus([(int(next(i for i in range(99) if zlib.crc32(str(i).encode()) % 7 == 2)), "a b")])).count() == 1


def test_words_without_a_number_go_by_their_own_neighbours(spark, corpus):
    rnd = random.Random(5)
    held = [i for i in range(3000) if zlib.crc32(str(i).encode()) % 7 == 2]

    def text(before, kind, frequent=True):
        rare = [f"{kind}{rnd.randrange(40)}ing" for _ in range(40)]
        return " ".join(f"{before} {kind if frequent and rnd.random() < 0.5 else word}" for word in rare)

    usual, unusual = ["ax", "by"], ["ay", "bx"]  # the latter never occur in training
    rows = [(i, text(*rnd.choice(usual))) for i in range(400) if i not in held]
    rows += [(i, text(*pair, frequent=False)) for i, pair in zip(held, usual + unusual)]
    got = {r["doc_id"]: r["score"] - r["base_score"] for r in score_texts(corpus(rows), head_words=5, classes=7).collect()}
    assert min(got[i] for i in held[:2]) > max(got[i] for i in held[2:4]) + 10
