"""Typed access to the source extracts stored as Parquet.

Each table is read with its declared schema rather than whatever the files
happen to carry, so a column that drifts in type fails at read time instead
of silently changing a result. Reading is lazy: Catalyst prunes columns and
pushes filters into the Parquet scan for every query built on top.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardstar.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``folder`` with its declared schema."""
    schema = SOURCE_SCHEMAS.get(name) or FEED_SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    # Cast by name: a Parquet file whose physical types are narrower (or a
    # CSV-converted table) still yields exactly the declared types.
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sources(
    spark: SparkSession, folder: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read several source tables at once, keyed by table name."""
    wanted = list(names) if names is not None else list(SOURCE_SCHEMAS)
    return {name: read_table(spark, folder, name) for name in wanted}


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there
    yet. Any other fault (storage, permissions, damaged files) is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
