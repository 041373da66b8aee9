"""Exact duplicates against a dictionary of texts."""

from __future__ import annotations

import hashlib
import random
import string

from pyspark.sql import functions as F

from wardstar.llm.exact import directory_depth, drop_exact_duplicates, exact_duplicates, text_index

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc)
    out = []
    for text, docs in groups.items():
        keep = max((d for d in docs if d is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(d, keep, len(docs), d == keep, digest) for d in docs]
    return sorted(out, key=str)


def test_groups_match_a_dictionary_also_where_keys_collide(spark, corpus):
    rnd = random.Random(1)
    texts = ["", None, "a", "A", "É", "é", "a ", "x" * 300_000, *(f"text {k % 90}" for k in range(300))]
    rows = [(i, rnd.choice([t, (t or "").upper() if t and t.isascii() else t])) for i, t in enumerate(texts)]
    rows += [(None, "a"), (None, "alone"), (7, texts[7])] + [(1000 + i, "Hot text") for i in range(400)]
    docs = corpus(rows).withColumn("key", F.lit("own column")).withColumn("chain", F.lit(1))
    for key_bits, bucket_keys in ((64, 20_000), (64, 10), (3, 10)):
        found = exact_duplicates(docs, key_bits=key_bits, bucket_keys=bucket_keys)
        assert sorted(map(tuple, found.collect()), key=str) == brute(rows)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted((d for d, _, _, stays, _ in brute(rows) if stays), key=str)
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_directory_doubles_until_no_bucket_is_overfull(spark, corpus):
    docs = corpus([(i, f"text {i}") for i in range(500)] + [(i, "copy") for i in range(500, 900)])
    index = text_index(docs, bucket_keys=40)
    sizes = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert len(sizes) >= 16 and max(sizes) <= 40 and sum(sizes) == 501
    keys = spark.range(64).select(F.shiftleft("id", 58).alias("key"))
    assert [directory_depth(keys, n) for n in (64, 63, 16, 1)] == [0, 1, 2, 6]
