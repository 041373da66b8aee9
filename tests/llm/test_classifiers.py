"""Quality and toxicity on held-out rows of corpora made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wardstar.llm.quality import score_quality, statistics
from wardstar.llm.toxicity import Lexicon, drop_toxic, score_clauses, score_toxicity

WORDS = ["stone", "river", "walks", "green", "table", "under", "light", "seven", "paper", "music", "cloud", "bread"]


def labelled(spark, corpus, make, column):
    """300 documents of which a fifth is marked by ``make``, and their labels."""
    rnd = random.Random(6)
    rows, labels = [], []
    for i in range(300):
        marked = rnd.random() < 0.2
        rows.append((i, make(rnd, rnd.choices(WORDS, k=rnd.randrange(20, 90)), marked)))
        labels.append((i, int(marked)))
    odd = [(1000, None), (1001, ""), (None, "no id"), (1002, "stone " * 50000), (5, rows[5][1])]
    labels += [(None, 1), (7, None), (4000, 1)]
    return corpus(rows + odd), spark.createDataFrame(labels, f"doc_id long, {column} int"), dict(labels[:300])


def accuracy(rows, truth):
    held = [r for r in rows if r["held_out"] and r["doc_id"] in truth]
    assert len(held) > 40
    return sum(r["predicted"] == truth[r["doc_id"]] for r in held) / len(held)


def test_quality_of_held_out_rows(spark, corpus):
    def make(rnd, words, good):
        return " ".join(words) + "." if good else " ".join(w + "###" if rnd.random() < 0.7 else w for w in words)

    docs, labels, truth = labelled(spark, corpus, make, "quality")
    rows = score_quality(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert accuracy(rows, truth) > 0.95
    one_kind = labels.where("quality = 1")
    assert {r["predicted"] for r in score_quality(docs, one_kind).collect()} == {1}
    assert score_quality(docs, labels.limit(0)).count() == docs.count()
    assert score_quality(docs.limit(0), labels).count() == 0


def test_statistics_of_a_small_text(spark):
    s = spark.createDataFrame([("AB ab, ab,\nx# 1!",)], "t string").select(statistics(F.col("t")).alias("s")).first()["s"]
    assert (s["words"], s["distinct"], s["repeated"], s["symbols"], s["shouts"]) == (5, 0.8, 0.2, 0.2, 0.2)
    assert (s["upper"], s["stops"], s["line_words"]) == (2 / 7, 0.4, 2.5)


def test_grammar_scores_clauses():
    lexicon = Lexicon({b"dolt": 1.0, b"clod*": 2.0})

    def score(text):
        return score_clauses(text.encode(), lexicon)

    assert score("what a dolt.") == (1, 1.0, 1.0)
    assert score("You dolt! Some cloddish thing; fine") == (2, 2.0, 3.5)
    assert score("you are not a dolt")[2] < 0.5 * score("you are a dolt")[2]
    assert score("he said you dolt")[2] == 0.5 * score("you dolt")[2]
    assert score("they kill time")[0] == 0 and score("I will kill you")[0] == 1
    assert score("") == (0, 0.0, 0.0)


def test_toxicity_of_held_out_rows(spark, corpus):
    def make(rnd, words, toxic):
        for _ in range(rnd.randrange(1, 4) if toxic else 0):
            words.insert(rnd.randrange(len(words)), rnd.choice(["dolthead", "lumpkin", "dolthorn"]))
        return " ".join(words)

    docs, labels, truth = labelled(spark, corpus, make, "toxic")
    rows = score_toxicity(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert accuracy(rows, truth) > 0.97
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} >= {i for i, t in truth.items() if not t} | {1000, 1001, None}
    assert score_toxicity(docs, labels.limit(0)).count() == docs.count()
    assert score_toxicity(docs.limit(0), labels).count() == 0
