"""Periodic runs against a comparison of every lag."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wardstar.llm import periodic
from wardstar.llm.periodic import collapse_runs, longest_runs, periodic_runs, run_report


def brute_runs(words, min_length):
    """Stretches that equal themselves ``q`` words further on, under their smallest q."""
    best = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(min_length, 2 * q):
                best.setdefault((start, i + q - start), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in best.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rnd):
    words = [b"%d" % rnd.randrange(rnd.choice([1, 2, 3, 30])) for _ in range(rnd.randrange(80))]
    for _ in range(rnd.randrange(3) if words else 0):
        at, period = rnd.randrange(len(words)), rnd.randrange(1, 12)
        for i in range(at + period, rnd.randrange(at, len(words))):
            words[i] = words[i - period]
    return words


def test_runs_match_a_comparison_of_every_lag(monkeypatch):
    rnd = random.Random(6)
    for steps in (50, 0):  # none allowed: texts with repeats are compared lag by lag
        monkeypatch.setattr(periodic, "STEPS_PER_WORD", steps)
        for _ in range(3000):
            words, least = made_up_words(rnd), rnd.choice([2, 3, 5, 12])
            assert periodic_runs(words, least) == brute_runs(words, least)


def test_long_texts_take_no_longer_than_their_words():
    assert periodic_runs([b"a"] * 300_000) == [(0, 300_000, 1)]
    assert periodic_runs([b"a", b"b", b"c"] * 100_000 + [b"a"]) == [(0, 300_001, 3)]
    assert periodic_runs([b"%d" % i for i in range(300_000)]) == []


def test_report_and_collapsed_texts(spark, corpus):
    cycle = "one two three "
    rows = [(1, "start " + cycle * 5 + "end"), (2, None), (3, ""), (4, "no  run\there"), (5, cycle * 4 + "x " * 12), (None, "é " * 12)]
    docs = corpus([*rows, rows[0]]).withColumn("run_report", F.lit("own column"))
    clean = collapse_runs(docs)
    assert clean.columns == docs.columns
    expected = dict(rows) | {1: "start one two three end", 5: "one two three x", None: "é"}
    assert {r["doc_id"]: r["text"] for r in clean.collect()} == expected and clean.count() == 7
    top = {r["doc_id"]: r for r in longest_runs(docs).collect()}
    assert tuple(top[1])[1:6] == (1, 1, 15, 3, 5000) and tuple(top[2])[1:6] == (0, None, None, None, None)
    assert tuple(top[5])[1:6] == (2, 0, 12, 3, 4000) and top[2][6:] == top[3][6:]
    assert docs.limit(0).select(run_report(F.col("text"))).count() == 0
