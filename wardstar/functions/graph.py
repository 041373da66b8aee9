"""Connected components of an undirected graph held in DataFrames.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
grouped minimum and a join, the edge count never grows beyond the input, and
the number of rounds is logarithmic in the component size. Each round's edges
are checkpointed to the session's checkpoint folder, so the lineage stays
short and a lost executor recomputes at most one round.

Groups are never expanded into all their pairs: callers link each member of
a group to one representative (a star), which has the same components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.session import checkpoint_dir


def _prepare_checkpoints(df: DataFrame) -> None:
    sc = df.sparkSession.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(checkpoint_dir(df.sparkSession))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        both.join(low, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.least(F.col("m"), F.col("u")).alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from the larger to the smaller endpoint.
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u") != F.col("v")
    )
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    members = down.join(low, "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("u"), F.col("m").alias("v")
    )
    centers = low.select("u", F.col("m").alias("v"))
    return members.unionByName(centers).distinct()


def _is_settled(edges: DataFrame) -> bool:
    """True when the edges are stars: no vertex points to two others, and no
    edge points to a vertex that itself points further."""
    split = edges.groupBy("u").count().where(F.col("count") > 1).select("u")
    chained = edges.select("v").join(edges.select(F.col("u").alias("v")), "v", "left_semi")
    return split.unionByName(chained.select(F.col("v").alias("u"))).isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame, vertex_col: str = "id") -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``vertices`` has a non-null integer ``vertex_col``; ``edges`` has columns
    ``src`` and ``dst`` (undirected, self-loops and repeats allowed). Returns
    one row ``(vertex_col, component)`` per distinct vertex. The rounds go on
    until every component is a star around its smallest member.
    """
    _prepare_checkpoints(vertices)
    current = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
        .checkpoint()
    )
    while not _is_settled(current):
        current = _small_star(_large_star(current)).checkpoint()

    labels = current.select(F.col("u").alias(vertex_col), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias(vertex_col), F.col("v").alias("component")).distinct()
    labelled = labels.unionByName(roots)
    return (
        vertices.select(vertex_col)
        .distinct()
        .join(labelled, vertex_col, "left")
        .withColumn("component", F.coalesce("component", F.col(vertex_col)))
    )
