"""SimHash fingerprints and near-duplicate groups against direct computation."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from wardstar.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_links


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ")
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", words) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, distance):
    """Smallest value reachable from each, by comparing all with all."""
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if bin((a ^ b) & (2**64 - 1)).count("1") <= distance and label[b] < label[a]:
                    label[a] = label[b]
                    changed = True
    return label


def test_fingerprint_matches_bit_by_bit_majority():
    texts = ["", None, "one", "Two Words", "É É x a b c", "a b c d e f g a b c", "word " * 500, "\x0b \t\n"]
    for t in texts:
        assert fingerprint((t or "").encode()) == brute_fingerprint(t)


def signed(x):
    return x - 2**64 if x >= 2**63 else x


@pytest.mark.parametrize("distance,node_rows", [(2, 20_000), (2, 12), (1, 7), (3, 25)])
def test_links_connect_what_is_near(spark, distance, node_rows):
    # Small node sizes split the dense clusters over several levels.
    rnd = random.Random(distance * node_rows)
    values = {0}
    for _ in range(6):
        centre = rnd.getrandbits(64)
        values.add(centre)
        for _ in range(25):
            near = centre
            for _ in range(rnd.randrange(1, 5)):
                near ^= 1 << rnd.randrange(64)
            values.add(near)
    values |= {signed(rnd.getrandbits(64)) & (2**64 - 1) for _ in range(60)}
    values = sorted(signed(v) for v in values)
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    links = [(r["src"], r["dst"]) for r in near_links(prints, distance, node_rows).collect()]
    label = {v: v for v in values}

    def root(v):
        while label[v] != v:
            v = label[v]
        return v

    for a, b in links:
        a, b = root(a), root(b)
        label[max(a, b)] = min(a, b)
    assert {v: root(v) for v in values} == groups_of(values, distance)


def test_groups_and_survivors_with_odd_rows(spark, corpus):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long), (3, long + " end"), (9, ""), (8, None), (7, "  "), (None, "lonely text here"), (1, "other words stand here")]
    rows += [(1, "other words stand here"), (None, "third kind of text without an id")]
    docs = corpus(rows).withColumn("component_id", F.lit("own column"))
    got = {(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()}
    prints = {i: brute_fingerprint(t) for i, t in rows if i}
    near = bin(prints[5] ^ prints[3]).count("1") <= 2
    assert got == {(5, 3 if near else 5), (3, 3), (9, 7), (8, 7), (7, 7), (None, None), (1, 1)}
    assert near_duplicates(docs).count() == len(rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted((r["doc_id"] or 0 for r in kept.collect()))
    assert ids == ([0, 0, 1, 3, 7] if near else [0, 0, 1, 3, 5, 7])
    assert near_duplicates(docs.limit(0)).count() == 0
