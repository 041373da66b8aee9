"""The columns that the corpus jobs derive from their operators."""

from __future__ import annotations

import hashlib

import pytest
import xxhash

from wardstar.llm import jobs

LEAK = "these ten words stand in the benchmark and nowhere else"


@pytest.fixture
def folder(spark, corpus, tmp_path):
    rows = [(1, f"start {LEAK} end", "a"), (2, "one two three four", "b"), (3, "One two  three four", "b")]
    rows += [(4, None, None), (5, "", "a"), (6, "short item here " * 3, "a"), (7, "two words", "b")]
    corpus(rows).write.parquet(f"{tmp_path}/documents.parquet")
    items = [("i2", LEAK), ("i10", LEAK + " again"), ("i3", "Short item"), ("i4", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), {doc: (text or "") for doc, text, _ in rows}


def test_leak_report(spark, folder):
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.benchmark_leaks(spark, folder[0]).collect()}

    def report(words, hit, items):
        return words, hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), hit > 0

    assert found[1] == report(12, 10, ["i10", "i2"])
    assert found[6] == report(9, 6, ["i3"])
    assert found[4] == found[5] == report(0, 0, [])


def test_fingerprints_and_groups(spark, folder):
    prints = {}
    for doc, text in folder[1].items():
        words = text.lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in jobs.near_duplicate_groups(spark, folder[0]).collect()}
    assert {d: f for d, (f, _) in found.items()} == {d: f"{f:016x}" for d, f in prints.items()}
    assert found[3][1] == found[2][1] == 2 and found[5][1] == found[4][1] == 4


def test_mix_takes_whole_documents(spark, folder):
    found = {r["doc_id"]: r for r in jobs.source_mix(spark, folder[0]).collect()}
    sizes = {doc: len(text.split()) for doc, text in folder[1].items()}
    assert {d: r["size"] for d, r in found.items()} == sizes
    for r in found.values():
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
    # Weights 1 and 2 share 31 words; the larger share stays under three times its source.
    assert found[1]["source_size"] == 21 and found[2]["source_size"] == 10
    assert found[1]["target"] == pytest.approx(31 / 3) and found[2]["target"] == pytest.approx(62 / 3)


def test_exact_copies(spark, folder):
    found = {r["doc_id"]: tuple(r)[1:4] for r in jobs.exact_copies(spark, folder[0]).collect()}
    assert found[4] == (5, 2, False) and found[5] == (5, 2, True) and found[2] == (2, 1, True)
