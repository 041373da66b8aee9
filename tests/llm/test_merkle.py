"""Merkle fingerprints: edited texts against plain Python, and tree comparison."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from wardstar.llm.merkle import branches, changed_paragraphs, edit_report


def brute_edited(rows):
    order = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
    following = {r[0]: order[(i + 1) % len(order)][1] or "" for i, r in enumerate(order)}
    out = {}
    for doc, text in rows:
        text = text or ""
        n = len(text)
        out[doc] = text[: n - n // 4] + (following[doc][: n // 4] if doc is not None else "")
    return out


def test_report_matches_plain_edits(spark, corpus):
    rnd = random.Random(8)
    ids = rnd.sample(range(-50, 10**12), 150)
    rows = [(i, "".join(rnd.choices("abé𝄞 \n", k=rnd.choice([0, 1, 3, 40, 700])))) for i in ids]
    rows += [(None, "x" * 100), (7, None)]
    docs = corpus(rows).withColumn("next", F.lit("own column")).withColumn("tree", F.lit(1))
    got = edit_report(docs).collect()
    assert len(got) == len(rows)
    expected = brute_edited(rows)
    roots = {}
    for r in got:
        text = dict(rows)[r["doc_id"]] or ""
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(expected[r["doc_id"]].encode()).hexdigest()
        assert (r["fingerprint"] == r["edited_fingerprint"]) == (text == expected[r["doc_id"]])
        assert roots.setdefault(r["fingerprint"], text) == text
        if len(text) == 700:
            assert r["near_edited"] > 0.55 > 0.2 > r["near_next"]
    assert edit_report(docs.limit(0)).count() == 0
    alone = edit_report(corpus([(1, "abcdefgh"), (1, "abcdefgh")])).collect()
    assert {r["edited_sha256"] for r in alone} == {hashlib.sha256(b"abcdefab").hexdigest()}


def test_differing_branches_locate_an_edit(spark):
    sections = [[f"line {i} of section {k}" for i in range(6)] + ["a line in every section"] for k in range(5)]

    def text(change=lambda s: None):
        own = [list(s) for s in sections]
        change(own)
        return "\n\n".join("\n".join(s) for s in own)

    cases = [
        (text(), [], []),
        (text(lambda s: s[3].insert(2, "new")), [], [(3, 2)]),
        (text(lambda s: s[1].pop(4)), [(1, 4)], []),
        (text(lambda s: s[0].insert(0, s[0][0])), [], [(0, 1)]),  # the second copy counts as new
        (text(lambda s: s[2].__setitem__(5, "changed")), [(2, 5)], [(2, 5)]),
        (text(lambda s: s.insert(1, ["new", "section"])), [], [(1, 0), (1, 1)]),
        (text(lambda s: (s[0].pop(0), s[4].append("end"))), [(0, 0)], [(4, 7)]),
        ("", [(k, i) for k in range(5) for i in range(7)], [(0, 0)]),
    ]
    pairs = spark.createDataFrame([(i, text(), c[0]) for i, c in enumerate(cases)], "i int, a string, b string")
    trees = pairs.select("i", branches(F.col("a")).alias("a"), branches(F.col("b")).alias("b"))
    found = trees.select("i", changed_paragraphs(F.col("a"), F.col("b")), changed_paragraphs(F.col("b"), F.col("a"))).collect()
    for i, gone, added in found:
        assert ([tuple(x) for x in gone], [tuple(x) for x in added]) == cases[i][1:], cases[i][0]
