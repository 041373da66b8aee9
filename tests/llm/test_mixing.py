"""Source targets against step-by-step resharing, and the copies taken."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wardstar.llm.mixing import mix_sources, source_targets, with_copies, word_count


def brute_targets(sizes, repeats=3):
    """Share by weight, cap what is above, share the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    capped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        rest = total - sum(capped.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > repeats * sizes[s]]
        if not over:
            return capped | share
        capped |= {s: repeats * sizes[s] for s in over}


def test_targets_match_repeated_resharing(spark):
    rnd = random.Random(2)
    for n in (1, 2, 5, 9, 30):
        sizes = {rnd.choice("aZé") + str(i): rnd.choice([0, 1, 5, 40, 3000, 100000]) for i in range(n)} | {None: 7}
        rows = spark.createDataFrame([(s, z) for s, z in sizes.items()], "source string, size long")
        got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
        assert got == pytest.approx(brute_targets(sizes))


def test_copies_stay_near_targets_and_repeat(spark):
    rnd = random.Random(3)
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", int(rnd.paretovariate(1.5) * 50)) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = with_copies(df)
    per_source = mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    for r in per_source.collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.08)
    again = with_copies(df.repartition(3))
    assert mixed.agg(F.max("copies")).first()[0] <= 3
    assert sorted(mixed.collect()) == sorted(again.select(mixed.columns).collect())


def test_words_and_odd_rows(spark, corpus):
    docs = corpus([(1, "a b\x0bc d\n"), (2, None, None), (3, ""), (4, " x "), (4, " x "), (None, "y y", None)])
    assert [r[0] for r in docs.select(word_count(F.col("text"))).collect()] == [3, 0, 0, 1, 1, 2]
    docs = docs.withColumn("copies", F.lit("own column")).withColumn("size", F.lit(1))
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert set(mixed.collect()) <= set(docs.collect())
    assert mix_sources(docs.limit(0)).count() == 0
    silent = corpus([(1, "", "a"), (2, None, "b")])
    assert mix_sources(silent).count() == 2
