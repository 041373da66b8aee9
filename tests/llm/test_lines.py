"""Repeated lines and line runs against direct search."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wardstar.llm.line_runs import remove_repeated_runs
from wardstar.llm.decontaminate import words_of
from wardstar.llm.passages import remove_repeated_passages, repeated_passages

LONG = " ".join(f"word{i}" for i in range(20))


def brute_runs(rows, size, words=50):
    """Texts after every later copy of a run is deleted: ``size`` lines, or 1, 2,
    4, ... lines that have ``words`` words or are the whole document."""
    docs = sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0))
    seqs = [[(i, x.strip(" ")) for i, x in enumerate((t or "").split("\n")) if x.strip(" ")] for _, t in docs]
    go = set()
    for n in sorted({size} | {k for k in (1, 2, 4, 8) if k < size}):
        places = {}
        for d, seq in enumerate(seqs):
            for p in range(len(seq) - n + 1):
                run = tuple(x for _, x in seq[p : p + n])
                if n == size or len(" ".join(run).split()) >= words or n == len(seq):
                    places.setdefault(run, []).append((d, p))
        for first, *later in places.values():
            kept = {(first[0], first[1] + k) for k in range(n)}
            go |= {(d, p + k) for d, p in later for k in range(n)} - kept
    out = {}
    for d, ((doc, text), seq) in enumerate(zip(docs, seqs)):
        gone, p = set(), 0
        while p < len(seq):
            q = p
            while q < len(seq) and (d, q) in go:
                q += 1
            if q > p:
                gone |= set(range(seq[p][0], seq[q - 1][0] + 1))
            p = q + 1
        out[doc] = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
    return out


def test_runs_match_direct_search(spark, corpus):
    rnd = random.Random(4)
    for size in (1, 2, 3, 5):
        rows = [(i, "\n".join(rnd.choices(["a", "b", " c", "c ", "", f"own {i}"], k=rnd.randrange(1, 14)))) for i in range(40)]
        rows += [(None, rows[3][1]), (90, None), (91, ""), (92, "a\n" * 30), (92, "a\n" * 30)]
        docs = corpus(rows).withColumn("rank", F.lit("own column")).withColumn("runs", F.lit(1)).withColumn("__runs", F.lit(2))
        got = remove_repeated_runs(docs, min_lines=size)
        assert got.columns == docs.columns
        found = got.collect()
        assert len(found) == len(rows)
        assert {r["doc_id"]: r["text"] for r in found} == brute_runs(rows, size)
    assert remove_repeated_runs(docs.limit(0)).count() == 0


def test_short_runs_with_a_whole_passage_go(spark, corpus):
    rnd = random.Random(8)
    pool = ["a", "b c", "d " * 6, "e " * 9, "f " * 12]
    rows = [(i, "\n".join(rnd.choices([*pool, f"own {i}"], k=rnd.randrange(1, 12)))) for i in range(60)]
    for size in (3, 5):
        got = remove_repeated_runs(corpus(rows), min_lines=size, min_words=12).collect()
        assert {r["doc_id"]: r["text"] for r in got} == brute_runs(rows, size, 12)


def test_passage_goes_from_documents_that_have_copies(spark, corpus):
    passage = "\n".join(f"line {k} of the passage" for k in range(3))
    rows = [(1, f"one\n{passage}"), (2, f"two\n{passage}\nend"), (3, f"two\n{passage}\nend")]
    rows += [(4, f"four\n{LONG} {LONG} {LONG}"), (5, f"{LONG} {LONG} {LONG}\nfive")]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_runs(corpus(rows)).collect()}
    assert got == dict(rows) | {2: "two\nend", 3: "", 5: "five"}


def test_repeated_passages_keep_the_first_and_carry_offsets(spark, corpus):
    rows = [
        (3, f"head\n{LONG}\nend"),
        (1, f"é first\n{LONG.upper()}!"),
        (None, f"{LONG}"),
        (5, "short line\nshort line"),
        (6, None),
        (7, ""),
        (8, f"{LONG}\n{LONG}"),
        (9, "another line " * 10),
        (9, "another line " * 10),
        (10, "Short  line, short line!"),
        (11, "short line"),
    ]
    docs = corpus(rows).withColumn("cuts", F.lit("own column"))
    found = repeated_passages(docs, min_words=15).collect()
    text = dict(rows)
    places = [(None, 0, len(LONG)), (3, 5, 5 + len(LONG)), (8, 0, 2 * len(LONG) + 1), (10, 0, 23)]
    assert sorted(((r["doc_id"], r["start_char"], r["end_char"]) for r in found), key=str) == sorted(places, key=str)
    assert {(r["kept_doc_id"], r["kept_start_char"]) for r in found} == {(1, 8), (5, 0)}
    cleaned = remove_repeated_passages(docs, min_words=15)
    assert cleaned.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == text | {3: "head\n\nend", None: "", 8: "", 10: "!"}
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passage_of_short_lines_goes_but_stock_lines_stay(spark, corpus):
    passage = "\n\n".join(f"short line {k} of one long passage" for k in range(9))
    rows = [(1, f"stock line\n{passage}\nx"), (2, f"stock line\nown\n{passage}\nz"), (3, "stock line\nlast"), (2, f"stock line\nown\n{passage}\nz")]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(corpus(rows)).collect()}
    assert got == dict(rows) | {2: "stock line\nown\n\nz"}
    (found,) = repeated_passages(corpus(rows)).collect()
    assert (found["doc_id"], found["kept_doc_id"], found["n_words"]) == (2, 1, 63)


def test_passages_inside_lines_match_direct_search(spark, corpus):
    rnd = random.Random(5)
    words = [f"w{k}" for k in range(400)] + ["é", "ß"]
    shared = [rnd.choices(words, k=rnd.randrange(50, 90)) for _ in range(6)]
    rows = []
    for i in range(120):
        parts = [rnd.choices(words, k=rnd.randrange(5, 60)) for _ in range(3)]
        if i % 2:
            parts.insert(rnd.randrange(4), rnd.choice(shared))
        rows.append((i, " ".join(w.title() if i % 3 else w for part in parts for w in part)))
    rows.append((500, " ".join(rnd.choices(words, k=200_000)) + " " + " ".join(shared[0])))
    seen: set[tuple] = set()
    repeated = {}
    for i, text in rows:
        own = words_of(text.encode())
        runs = [tuple(own[k : k + 50]) for k in range(len(own) - 49)]
        repeated[i] = {w for k, run in enumerate(runs) if run in seen for w in range(k, k + 50)}
        seen |= set(runs)
    assert sum(map(bool, repeated.values())) > 50
    cut = {i: set() for i, _ in rows}
    for r in repeated_passages(corpus(rows)).collect():
        text = dict(rows)[r["doc_id"]]
        before = len(words_of(text[: r["start_char"]].encode()))
        cut[r["doc_id"]] |= set(range(before, before + r["n_words"]))
        assert len(words_of(text[r["start_char"] : r["end_char"]].encode())) == r["n_words"]
    for i, gone in cut.items():
        assert gone <= repeated[i] and len(gone) >= 0.5 * len(repeated[i])
