"""Near-duplicate groups from SimHash fingerprints and a binary trie self-join.

A document's fingerprint takes each of its 64 bits from the majority of its
shingles' hashes. Documents whose fingerprints differ in few bits are linked,
and linked documents form a group. The links come from a self-join of the
binary trie over the distinct fingerprints: pairs of nodes are walked down
together, the differing bits of their paths add up, and a pair is dropped as
soon as they exceed the budget.

To spread the trie over tasks it is entered below its top: two fingerprints
within ``d`` bits agree fully on at least one of ``d + 1`` blocks of bits, so
every fingerprint is filed once under each of its blocks, rotated to the front.
A node with too many fingerprints for one task is first split into pairs of its
descendants, with the same bit count and pruning. Inside a task the walk is
vectorised, and links are reported as one link per fingerprint to its local
group, never as all pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.graph import connected_components
from wardstar.llm.tables import free_name, stored

SHINGLE = 3
MAX_DISTANCE = 2
#: Fingerprints per trie node, and per task, before a node is split.
NODE_ROWS = 20_000
_BITS = 64
_SPLIT_BITS = 4
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a UTF-8 text as an unsigned 64-bit number; zero without words."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII blanks split
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    counts = np.zeros(_BITS, np.int64)
    hashed = partial(xxhash.xxh64_intdigest, seed=42)
    for at in range(0, n, _CHUNK):
        end = min(n, at + _CHUNK)
        parts = zip(*(words[at + k : end + k] for k in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.fromiter(map(hashed, map(b" ".join, parts)), np.dtype("<u8"), end - at)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = np.packbits(2 * counts > n, bitorder="little")
    return int(bits.view("<u8")[0])


def simhash(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of each text as a signed 64-bit column (null text: zero)."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t or b"", shingle) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return of(text)


def _local_groups(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest linked index for each of ``n`` rows."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def trie_pairs(
    keys: np.ndarray, frontier: tuple[np.ndarray, ...], depth: int, budget: int
) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``keys`` within ``budget`` differing bits.

    ``frontier`` holds node pairs as ranges of the sorted ``keys`` (left start
    and end, right start and end) and the bits they differ in so far; a range
    paired with itself is joined with itself. The keys of a range agree on
    their first ``depth`` bits and are distinct.
    """
    a0, a1, b0, b1, used = frontier
    found = []
    for level in range(depth, _BITS + 1):
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[single], b0[single]
        near = (i != j) & (np.bitwise_count(keys[i] ^ keys[j]) <= budget)
        found.append((i[near], j[near]))
        a0, a1, b0, b1, used = (x[~single] for x in (a0, a1, b0, b1, used))
        if level == _BITS or not len(a0):
            break
        zeros = np.concatenate([[0], np.cumsum((keys >> np.uint64(_BITS - 1 - level)) & np.uint64(1) == 0)])
        a_mid, b_mid = a0 + zeros[a1] - zeros[a0], b0 + zeros[b1] - zeros[b0]
        itself = a0 == b0
        other = ~itself  # a range with itself has one mixed pair of halves, not two
        a0, a1, b0, b1, used = (
            np.concatenate(x)
            for x in (
                (a0, a_mid, a0, a_mid[other]),
                (a_mid, a1, a_mid, a1[other]),
                (b0, b_mid, b_mid, b0[other]),
                (b_mid, b1, b1, b_mid[other]),
                (used, used, used + 1, used[other] + 1),
            )
        )
        keep = (a1 > a0) & (b1 > b0) & (used <= budget)
        a0, a1, b0, b1, used = (x[keep] for x in (a0, a1, b0, b1, used))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _join_nodes(budget: int):
    """Joins the node pairs of one task; all of them lie at one depth."""

    def join(rows: pa.Table) -> pa.Table:
        key = rows["key"].to_numpy().view(np.uint64)
        path = [rows[c].to_numpy() for c in ("left", "right", "side")]
        order = np.lexsort((key, path[2], path[1], path[0]))
        key, used, fp = key[order], rows["used"].to_numpy()[order], rows["fp"].to_numpy()[order]
        left, right, side = (x[order] for x in path)
        new = np.ones(len(key), bool)
        new[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(key))
        ones = np.concatenate([[0], np.cumsum(side)])
        mid = end - (ones[end] - ones[start])  # the right node's fingerprints come last
        itself = left[start] == right[start]
        frontier = (start, np.where(itself, end, mid), np.where(itself, start, mid), end, used[start])
        full = (frontier[1] > frontier[0]) & (frontier[3] > frontier[2])
        i, j = trie_pairs(key, tuple(x[full] for x in frontier), int(rows["depth"][0].as_py()), budget)
        group = _local_groups(len(key), i, j)
        linked = np.flatnonzero(group != np.arange(len(key)))
        return pa.table({"src": fp[linked], "dst": fp[group[linked]]})

    return join


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links ``(src, dst)`` that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has distinct non-null fingerprints in ``fp``. Two fingerprints
    within the distance are connected by a path of links, each of which joins
    fingerprints that are themselves connected by such steps.
    """
    blocks = max_distance + 1
    edges = [_BITS * b // blocks for b in range(blocks + 1)]
    filed = F.explode(
        F.array(
            *(
                F.struct(
                    F.lit(b).alias("block"),
                    F.lit(edges[b + 1] - edges[b]).alias("depth"),
                    (F.shiftleft("fp", edges[b]).bitwiseOR(F.shiftrightunsigned("fp", _BITS - edges[b])) if b else F.col("fp")).alias("key"),
                )
                for b in range(blocks)
            )
        )
    )
    top = F.expr(f"shiftrightunsigned(key, {_BITS} - depth)")
    rows = (
        prints.select("fp", filed.alias("f"))
        .select("fp", "f.*")
        .select("*", top.alias("left"), top.alias("right"), F.lit(0).alias("side"), F.lit(0).alias("used"))
    )
    node = ["block", "depth", "left", "right"]
    small = []
    while True:
        sizes = rows.groupBy(*node).count()
        # A node without a partner for any of its fingerprints is left out.
        fit = sizes.where(F.col("count").between(2, node_rows)).drop("count")
        small.append(rows.join(fit, node))
        large = sizes.where(F.col("count") > node_rows).drop("count")
        if large.isEmpty():
            break
        # Pairs of the node's descendants, pruned like any other pair.
        bits = F.expr(f"cast(shiftrightunsigned(shiftleft(key, depth), {_BITS - _SPLIT_BITS}) as int)")
        partner = F.explode(
            F.filter(
                F.sequence(F.lit(0), F.lit(2**_SPLIT_BITS - 1)),
                lambda y: F.col("used") + F.bit_count(F.col("bits").bitwiseXOR(y)) <= max_distance,
            )
        )
        same = F.col("left") == F.col("right")
        mine, theirs = F.col("bits"), F.col("partner")
        first = F.when(same, F.least(mine, theirs)).when(F.col("side") == 0, mine).otherwise(theirs)
        second = F.when(same, F.greatest(mine, theirs)).when(F.col("side") == 0, theirs).otherwise(mine)
        rows = stored(
            rows.join(large, node)
            .withColumn("bits", bits)
            .withColumn("partner", partner)
            .select(
                "fp",
                "block",
                (F.col("depth") + _SPLIT_BITS).alias("depth"),
                "key",
                (F.shiftleft("left", _SPLIT_BITS) + first).alias("left"),
                (F.shiftleft("right", _SPLIT_BITS) + second).alias("right"),
                F.when(same, (mine > theirs).cast("int")).otherwise(F.col("side")).alias("side"),
                (F.col("used") + F.bit_count(mine.bitwiseXOR(theirs))).alias("used"),
            ),
            "trie-nodes",
        )
    nodes = small[0]
    for more in small[1:]:
        nodes = nodes.unionByName(more)
    tasks = 1 + prints.count() * blocks // node_rows
    return (
        nodes.withColumn("task", F.pmod(F.xxhash64(*node), F.lit(tasks)))
        .groupBy("depth", "block", "task")
        .applyInArrow(_join_nodes(max_distance), "src long, dst long")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``, ``fp`` and ``component_id``.

    ``component_id`` is the smallest id among the documents reachable over
    links, null only where all of them lack one. Empty and null texts have
    fingerprint zero and are linked like any other. ``text_hash`` tells rows
    with a repeated id apart.
    """
    prints = stored(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.xxhash64(text_col).alias("text_hash"),
            simhash(F.col(text_col), shingle).alias("fp"),
        ),
        "simhash",
    )
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("doc_id")), "simhash-distinct")
    groups = connected_components(distinct, near_links(distinct, max_distance), "fp")
    named = distinct.join(groups, "fp")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return prints.join(named.select("fp", "component").join(smallest, "component").drop("component"), "fp").select(
        "doc_id", "text_hash", "fp", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with
    the smallest id (nulls last), and one row of it where rows repeat."""
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    found = near_duplicates(docs, id_col, text_col, **settings)
    # Groups whose documents all lack an id are told apart by their fingerprint.
    group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("fp"))]
    kept = found.groupBy(*group).agg(F.min(rank).alias("first")).select(
        F.col("first.doc_id").alias("__kept_id"), F.col("first.text_hash").alias("__kept_hash")
    )
    text_hash = free_name(docs, "text_hash")
    hashed = docs.withColumn(text_hash, F.xxhash64(text_col))
    same = hashed[id_col].eqNullSafe(kept["__kept_id"]) & (hashed[text_hash] == kept["__kept_hash"])
    return hashed.join(kept, same, "left_semi").dropDuplicates([id_col, text_hash]).drop(text_hash)
