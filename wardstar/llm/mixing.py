"""Mixing sources to target weights by repeating whole documents.

Each source's words are summed, its target divided by that sum is its
repetition rate, and every document is emitted ``floor(rate)`` times plus one
more time with probability equal to the rate's fraction. The draws are seeded
hashes, so reruns agree. A document gets its extra copy if it draws less than its
source's limit; the limit is set from the words that the draws below it add up to,
so the words taken stay near the target even in a source of few documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.tables import stored

WEIGHTS = (1, 2, 3)
#: No source is repeated more often than this.
MAX_REPEATS = 3
#: Different numbers a document can draw, which bounds the sums kept per source.
DRAWS = 1 << 16
SEED = 7


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the size of all. A target stops at ``max_repeats`` times its
    source's size; what is left is shared again by weight until none is above.
    Only this table of one row per source is ordered as a whole.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*(F.lit(float(w)) for w in weights))[place % len(weights)]
    cap = (max_repeats * F.col("source_size")).cast("double")
    everything = Window.partitionBy()
    # Sources reach their cap in the order of cap per weight. One is capped if
    # the share it gets with all earlier ones capped is no smaller.
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)
    free = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything)
    share = F.least(F.col("cap"), rest * F.col("weight") / F.nullif(free, F.lit(0.0)))
    return (
        sources.withColumn("place", place)
        .withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("capped", left / weight_left * F.col("weight") >= F.col("cap"))
        .withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise(share))
        .select("source", "source_size", "target")
    )


def source_rates(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """One row per source: ``of_source``, ``source_size``, ``target``, ``repeats`` of
    every document, and ``limit``: documents that draw a lower number get one more copy.

    ``sized`` has ``source``, ``size`` and ``draw``. The limit is where the words of the
    documents below it come nearest to what the whole repeats leave open.
    """
    drawn = sized.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    targets = source_targets(drawn, weights, max_repeats).withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.try_divide("target", "source_size")).otherwise(F.lit(1.0))
    below = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    left = (F.col("rate") - F.col("repeats")) * F.col("source_size")
    nobody = F.struct(left.alias("off"), F.lit(0).cast("long").alias("limit"))
    upto = F.struct(F.abs(F.col("below") - left).alias("off"), (F.col("draw") + 1).alias("limit"))
    return (
        drawn.withColumn("below", below)
        .join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("rate", rate)
        .withColumn("repeats", F.floor("rate"))
        .groupBy("of_source", "source_size", "target", "repeats")
        .agg(F.min(F.least(nobody, upto))["limit"].alias("limit"))
    )


def with_copies(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` to rows of ``doc_id,
    source, size`` and any further columns but these.

    A document without words is repeated like the others of its source; in a
    source without any words the rate is one. The rates are stored first, so rows
    stay where they are while the table of sources is small enough to broadcast.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(DRAWS))
    rates = stored(source_rates(sized.select("source", "size", draw.alias("draw")), weights, max_repeats), "source-rates")
    return (
        sized.join(rates, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("copies", (F.col("repeats") + (draw < F.col("limit")).cast("int")).cast("int"))
        .drop("of_source", "repeats", "limit")
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings
) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, or left out."""
    sized = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
    )
    drawn = with_copies(sized, **settings).where("copies > 0")
    return drawn.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
