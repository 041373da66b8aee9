"""The conversation trie against a dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from wardstar.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def brute_trie(turns, convs):
    said = {c: [] for c in convs}
    for conv, turn, role, text in turns:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    nodes = {}
    for conv, rows in said.items():
        path = tuple(r[2:] for r in sorted(rows))
        for depth in range(len(path) + 1):
            nodes.setdefault(path[:depth], []).append((conv is None, conv, depth == len(path)))
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        parents = {p[:-1] for p in nodes if p}
        ends = ",".join("" if c is None else str(c) for _, c, end in sorted(members, key=str) if end) if len(members) == 1 else None
        if ends is None:
            ids = sorted((c for _, c, end in members if end and c is not None)), any(end and c is None for _, c, end in members)
            ends = ",".join([*map(str, ids[0]), *([""] if ids[1] else [])])
        out.append(
            (
                min(members, key=lambda m: (m[0], m[1] or 0))[1],
                len(path),
                min(nodes[path[:-1]], key=lambda m: (m[0], m[1] or 0))[1] if path else None,
                len(members),
                sum(len(p) == len(path) + 1 for p in below),
                sum(p not in parents for p in below),
                sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(out, key=str)


def test_trie_matches_all_beginnings(spark):
    rnd = random.Random(3)  # the turns are made up for this test
    turns = []
    for conv in [*range(150), None]:
        for turn in range(rnd.randrange(7)):
            turns.append((conv, turn or None, rnd.choice(["user", None]), rnd.choice(["hi", "hi", "é", None, f"own {conv}"])))
    turns += [(500 + k, t, "user", f"turn {t}") for k in range(300) for t in range(3 + k % 2)]
    rnd.shuffle(turns)
    df = spark.createDataFrame(turns, TURNS)
    convs = {t[0] for t in turns}
    # With very few counters nearly every prefix seems shared; the result stays the same.
    for counters in (1 << 26, 1 << 15):
        found = prefix_trie(df.withColumn("depth", F.lit("own column")), max_counters=counters)
        assert sorted(map(tuple, found.collect()), key=str) == brute_trie(turns, convs)
    silent = spark.createDataFrame([(c,) for c in [*convs, 900, 901]], "conv_id long")
    assert sorted(map(tuple, prefix_trie(df, silent).collect()), key=str) == brute_trie(turns, [*convs, 900, 901])


def test_few_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    alone = [(4, 0, "user", "made up"), (4, 1, "user", "made up")]
    assert sorted(map(tuple, prefix_trie(spark.createDataFrame(alone, TURNS)).collect()), key=str) == brute_trie(alone, [4])
