"""Benchmark leaks against a search for every window in every document."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from wardstar.llm.decontaminate import ItemAutomaton, leaks, remove_leaks, words_of


def plain_words(text):
    return [w for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]


def brute(words, items, window):
    hit, found = set(), set()
    for item, text in items:
        own = plain_words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(item)
    return hit, found


def test_words_match_their_pattern():
    text = "Ünïcode WORDS_and 42 d'été\x7fÉ [x]{y}~\n"
    assert [w.decode() for w in words_of(text.encode())] == plain_words(text)


def test_automaton_finds_every_window():
    rnd = random.Random(5)
    for trial in range(300):
        letters = "ab" if trial % 2 else "abcde"
        items = [(str(i), " ".join(rnd.choices(letters, k=rnd.randrange(0, 9)))) for i in range(rnd.randrange(1, 6))]
        window = rnd.randrange(1, 6)
        automaton = ItemAutomaton([(i, words_of(t.encode())) for i, t in items], window)
        words = rnd.choices(letters + "z", k=rnd.randrange(0, 40))
        found, spans = automaton.match([w.encode() for w in words])
        hit, expected = brute(words, items, window)
        assert found == expected
        assert {i for a, b in spans for i in range(a, b + 1)} == hit


ITEMS = [(1, "one two Three, four"), (2, "short"), (3, None), (4, ""), (5, "three four five six"), (5, "three four five six")]


def test_leaks_with_odd_rows_and_several_blocks(spark, corpus):
    texts = ["x one two three FOUR five six y", "a SHORT text", "", None, "nothing here", "x one two three FOUR five six y"]
    docs = corpus([(i if i != 4 else None, t) for i, t in enumerate(texts)])
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    for block_words in (4, 1000):
        rows = docs.select("text", leaks(F.col("text"), items, window=3, block_words=block_words).alias("f")).collect()
        assert len(rows) == len(texts)
        for r in rows:
            words = plain_words(r["text"])
            hit, found = brute(words, [(str(i), t) for i, t in ITEMS], 3)
            assert (r["f"]["n_words"], r["f"]["n_hit"]) == (len(words), len(hit))
            assert r["f"]["items"] == sorted(found)
    empty = items.limit(0)
    assert docs.select(leaks(F.col("text"), empty).alias("f")).where("f.n_hit > 0").isEmpty()
    assert docs.limit(0).select(leaks(F.col("text"), items).alias("f")).count() == 0


def test_leaked_spans_are_cut_and_covered_documents_dropped(spark, corpus):
    items = spark.createDataFrame([(1, "w1 w2 w3 w4")], "item_id int, text string")
    docs = corpus([(1, "A b c d, (W1 w2; w3)! e f"), (2, "w1 w2 w3 w4"), (3, None), (4, "clean text"), (4, "clean text")])
    docs = docs.withColumn("leaks", F.lit("own column"))
    got = sorted((r["doc_id"], r["text"]) for r in remove_leaks(docs, items, window=3).collect())
    assert got == [(1, "A b c d, ()! e f"), (3, None), (4, "clean text"), (4, "clean text")]
    assert remove_leaks(docs, items, window=3).columns == docs.columns
