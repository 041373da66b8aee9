"""A trie of conversations: which of them begin with the same turns.

Every conversation is read in order and each of its beginnings (prefixes) gets a digest.
A count-min sketch over the digests screens them: where it estimates one, the prefix
stands in no other conversation, and neither does any longer one. Those tails are nodes
of their own and are written where they are. Only prefixes that others may share are
shuffled, grouped exactly, and summed up along the conversations they belong to.

All shuffled rows are short: texts are hashed where they are read. A beginning that very
many conversations share is counted before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.tables import joined_by_key, stored

#: Most counters in each of the sketch's two rows; 16 MB of bits are sent to the tasks.
MAX_COUNTERS = 1 << 26
#: Digests are sums modulo this prime, so that they fit a long.
_PRIME = (1 << 61) - 1
_NO_ID = (1 << 63) - 1
_NODE = ["depth", "a", "b"]


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and beginning, the empty one included."""
    conv = F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = [F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "a"), (2, "b"))]
    rows = turns.select(conv, F.lit(1).alias("begun"), "turn", role.alias("role"), *said, F.length(text).cast("long").alias("chars"))
    roots = conversations.select(conv).distinct().selectExpr("conv", "0 begun", "null turn", "'' role", "0L a", "0L b", "0L chars")
    order = Window.partitionBy("conv").orderBy("begun", F.col("turn").asc_nulls_first(), "role", "a", "b")
    along = Window.partitionBy("conv").orderBy("depth")

    def digest(of: str) -> Column:
        """A sum over all turns so far, each hashed together with its place."""
        placed = F.when(F.col("depth") > 0, F.xxhash64("depth", of)).otherwise(F.lit(0))
        return F.pmod(F.sum(placed.cast("decimal(20,0)")).over(order), F.lit(_PRIME)).cast("long")

    return (
        roots.unionByName(rows)
        .withColumn("depth", F.row_number().over(order).cast("long") - 1)
        .select("conv", "depth", "chars", digest("a").alias("a"), digest("b").alias("b"))
        .withColumn("deeper", F.lead("depth").over(along).isNotNull())
        .withColumn("two_deeper", F.lead("depth", 2).over(along).isNotNull())
        .withColumn("above", F.lag(F.struct("a", "b")).over(along))
    )


def shared_by_others(prefixes: DataFrame, max_counters: int = MAX_COUNTERS):
    """A count-min sketch of the digests ``a`` and ``b``, as a function of two columns.

    It is false only for digests that occur once: both rows of the sketch count all
    digests that fall on a counter, so neither can be below the true number.
    """
    width = min(max_counters, max(1 << 16, 1 << (4 * prefixes.count()).bit_length()))
    counters = F.explode(F.array(F.col("a") % width, width + F.col("b") % width)).alias("counter")
    crowded = prefixes.select(counters).groupBy("counter").count().where("count > 1").select(F.col("counter") + 1)
    place = F.col(crowded.columns[0])
    parts = crowded.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((2 * width // 32768, 4096), np.uint8)
    for row in parts.collect():
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    sketch = prefixes.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.arrow_udf("boolean")
    def shared(a: pa.Array, b: pa.Array) -> pa.Array:
        found = np.ones(len(a), bool)
        for digest, row in ((a, 0), (b, width)):
            counter = digest.fill_null(0).to_numpy(zero_copy_only=False) % width + row
            found &= (sketch.value[counter >> 3] >> (counter & 7) & 1).astype(bool)
        return pa.array(found)

    return shared


def _digests_of_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; rows come ordered by node and id."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(_NODE, node)) | {"ends": digest.hexdigest()}], ENDS)

    ENDS = pa.schema([*((c, pa.int64()) for c in _NODE), ("ends", pa.string())])
    for batch in batches:
        columns = [batch[c].to_pylist() for c in (*_NODE, "conv")]
        for *place, conv in zip(*columns):
            written = b"" if conv == _NO_ID else b"%d" % conv
            if place == node:
                digest.update(b"," + written)
            else:
                if node:
                    yield done()
                node, digest = place, hashlib.sha256(written)
    if node:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, max_counters: int = MAX_COUNTERS) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (the root).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``, if given,
    lists every ``conv_id``, so that those without turns count too. Columns of a node:
    ``conv_id`` (the smallest conversation that begins so), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes below it without
    children), ``saved_tokens`` (code points that storing each node's last text once saves,
    in its whole subtree) and ``ends_sha256`` (digest of the conversations that end here).

    Turns are ordered by ``turn``, nulls first, then by role and by the hash of the text.
    Null roles and texts count as empty. Rows without a ``conv_id`` are one conversation,
    which ranks last and shows as null. Repeated rows are turns of their own.
    """
    prefixes = stored(_prefixes(turns, turns if conversations is None else conversations), "conversation-prefixes")
    shared = shared_by_others(prefixes, max_counters)
    marked = prefixes.withColumn("shared", shared("a", "b")).withColumn("below_shared", shared("above.a", "above.b") & (F.col("depth") > 0))
    own_end = F.sha2(F.when(F.col("conv") == _NO_ID, "").otherwise(F.col("conv").cast("string")), 256)
    no_end = F.sha2(F.lit(""), 256)

    def alone(depth: Column, parent: Column, deeper: Column) -> list[Column]:
        """A node of one conversation."""
        children = deeper.cast("long")
        ends = F.when(deeper, no_end).otherwise(own_end)
        return [F.col("conv"), depth, parent, F.lit(1), children, F.lit(1), F.lit(0), ends]

    tails = marked.where(~F.col("shared") & ~F.col("below_shared")).select(
        *alone(F.col("depth"), F.when(F.col("depth") > 0, F.col("conv")), F.col("deeper"))
    )
    common = stored(marked.where("shared").drop("shared", "below_shared", "above"), "shared-prefixes")
    ended = (~F.col("deeper")).cast("long")
    nodes = common.groupBy(*_NODE).agg(F.min("conv").alias("top"), F.count("*").alias("n"), F.sum(ended).alias("ended"))
    known = joined_by_key(common, nodes.select("a", F.col("b").alias("b2"), F.col("depth").alias("depth2"), "top", "n", "ended"), "a", "n")

    along = Window.partitionBy("conv").orderBy("depth")
    first = F.col("top") == F.col("conv")
    next_is_shared = F.coalesce(F.lead("depth").over(along) == F.col("depth") + 1, F.lit(False))
    leaf = F.max(F.when(~F.col("deeper"), first & (F.col("ended") == F.col("n")))).over(Window.partitionBy("conv"))
    saved = F.when(first, (F.col("n") - 1) * F.col("chars")).otherwise(0)
    summed = stored(
        known.where((F.col("b") == F.col("b2")) & (F.col("depth") == F.col("depth2")))
        .withColumn("above", F.when(F.lag("depth").over(along) == F.col("depth") - 1, F.lag("top").over(along)))
        .withColumn("next_shared", next_is_shared)
        .withColumn("opens", F.when(next_is_shared, F.lead(first).over(along)).otherwise(F.col("deeper")))
        .withColumn("leaf", F.coalesce(leaf, F.lit(True)))
        .withColumn("saved", F.sum(saved).over(along.rowsBetween(Window.currentRow, Window.unboundedFollowing))),
        "summed-prefixes",
    )
    borders = summed.where(F.col("deeper") & ~F.col("next_shared")).select(
        *alone(F.col("depth") + 1, F.col("top"), F.col("two_deeper"))
    )
    ends = (
        common.where(~F.col("deeper"))
        .select(*_NODE, "conv")
        .repartition(*_NODE)
        .sortWithinPartitions(*_NODE, "conv")
        .mapInArrow(_digests_of_ends, "depth long, a long, b long, ends string")
    )
    members = summed.select(
        *_NODE,
        "conv",
        F.when(first, F.when(F.col("depth") > 0, F.coalesce("above", "conv"))).alias("parent"),
        F.lit(1).alias("one"),
        F.col("opens").cast("long").alias("opens"),
        F.col("leaf").cast("long").alias("leaf"),
        "saved",
    )
    grouped = (
        members.unionByName(ends, allowMissingColumns=True)
        .groupBy(*_NODE)
        .agg(
            F.min("conv").alias("conv"),
            F.min("parent").alias("parent"),
            *(F.sum(c).alias(c) for c in ("one", "opens", "leaf", "saved")),
            F.coalesce(F.max("ends"), no_end).alias("ends"),
        )
        .select("conv", "depth", "parent", "one", "opens", "leaf", "saved", "ends")
    )
    kinds = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    names = [kind.split()[0] for kind in kinds.split(", ")]
    found = grouped.union(borders).union(tails).toDF(*names, "ends_sha256")
    ids = {c: F.nullif(F.col(c), F.lit(_NO_ID)) for c in ("conv_id", "parent_conv_id")}
    return found.withColumns({c: F.col(c).cast("long") for c in names}).withColumns(ids)
