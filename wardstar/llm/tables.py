"""Reading corpus tables and small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.session import scratch_path

#: A key with more than one in so many rows is joined apart from the others.
FREQUENT = 1_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once under the session's shared checkpoint folder and read
    it back, so later steps neither recompute it nor depend on an executor."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a variant of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def joined_by_key(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` left-joined with ``groups``, which has one row per ``key`` (a long) and
    the number of ``rows`` it stands for in ``size``.

    Keys that hold more than one in ``FREQUENT`` rows are joined by broadcast (there are
    fewer than ``FREQUENT`` of them), so that none of them fills a task.
    """
    limit = rows.count() // FREQUENT
    fields = [c for c in groups.columns if c != key]
    of_key, frequent, rare = (free_name(rows, name) for name in ("of_key", "frequent", "rare"))

    def packed(part: Column, name: str) -> DataFrame:
        return groups.where(part).select(F.col(key).alias(of_key), F.struct(*fields).alias(name))

    marked = rows.join(F.broadcast(packed(F.col(size) > limit, frequent)), F.col(key) == F.col(of_key), "left").drop(of_key)
    # Rows already joined are spread by their content and match nothing.
    dealt = F.when(F.col(frequent).isNull(), F.col(key)).otherwise(F.xxhash64(*rows.columns))
    same = (dealt == F.col(of_key)) & F.col(frequent).isNull()
    joined = marked.join(packed(F.col(size) <= limit, rare), same, "left")
    return joined.select(*rows.columns, *(F.coalesce(F.col(frequent)[c], F.col(rare)[c]).alias(c) for c in fields))
