"""Patient record matching: records that likely belong to one person.

Two records are linked when their normalized record numbers (mrn) are equal,
or their normalized first name, last name and birth date are all equal; the
clusters are the connected groups under these links. Each group of equal
values is linked as a star (every member to the group's smallest id), never
as all pairs, and the star edges go through the distributed connected
components of ``functions.graph``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.graph import connected_components
from wardstar.functions.text import match_key


def _star_edges(df: DataFrame, keys: list[str]) -> DataFrame:
    """Edges from every member of each key group to the group's smallest id."""
    groups = df.groupBy(*keys).agg(F.min("patient_id").alias("dst"))
    return df.join(groups, keys).select(F.col("patient_id").alias("src"), "dst")


def patient_duplicate_clusters(patients: DataFrame) -> DataFrame:
    """One row per patient in a cluster of two or more records: the
    cluster id (smallest patient id in it) and its size."""
    norm = patients.select(
        "patient_id",
        match_key(F.col("mrn")).alias("mrn_key"),
        match_key(F.col("first_name")).alias("first_key"),
        match_key(F.col("last_name")).alias("last_key"),
        "date_of_birth",
    )
    by_mrn = _star_edges(norm.where(F.col("mrn_key").isNotNull()), ["mrn_key"])
    by_name = _star_edges(
        norm.where(F.col("first_key").isNotNull() & F.col("last_key").isNotNull()
                   & F.col("date_of_birth").isNotNull()),
        ["first_key", "last_key", "date_of_birth"],
    )
    edges = by_mrn.unionByName(by_name).where(F.col("src") != F.col("dst"))
    labels = connected_components(
        edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))),
        edges,
    )
    sized = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sized, "component")
        .where(F.col("cluster_size") >= 2)
        .select(F.col("id").alias("patient_id"), F.col("component").alias("cluster_id"),
                F.col("cluster_size").cast("long"))
    )
