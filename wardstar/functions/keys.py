"""Surrogate keys that do not depend on how the data is split.

``monotonically_increasing_id`` changes with the partitioning, and a
``row_number()`` over the whole table runs in a single task. Instead the rows
are cut into ranges of the ordering column at approximate quantiles, each
range is numbered on its own (one task per range), and each range's start is
the number of rows in the ranges before it. The result equals
``offset + row_number() OVER (ORDER BY order_by)`` exactly; the quantiles only
decide how the work is spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "__key_bucket"
_START = "__key_start"


def _default_buckets(df: DataFrame) -> int:
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(4, 4 * partitions)


def assign_surrogate_keys(
    df: DataFrame,
    order_by: Sequence[str],
    key_col: str,
    offset=0,
    buckets: int | None = None,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``key_col`` = ``offset`` + 1-based rank of each row by ``order_by``.

    ``order_by`` is ascending with nulls last; list enough columns to make
    the order total, or tied rows are numbered in an arbitrary order. The
    first column, when numeric, decides the ranges. ``buckets=1`` numbers
    everything in one task and suits tables of a known small size. ``offset``
    is a number or a Column (for example a maximum key as a scalar subquery).
    ``bounds_from`` is a cheaper table holding the same first column (for
    example a stored parent table) to take the range boundaries from, when
    ``df`` itself is expensive to compute; the keys stay exact either way.
    """
    order_by = list(order_by)
    first = order_by[0]
    numeric = isinstance(df.schema[first].dataType, T.NumericType)
    n_buckets = 1 if not numeric else (buckets or _default_buckets(df))

    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        # A bounded list of n_buckets - 1 numbers reaches the driver.
        source = bounds_from if bounds_from is not None else df
        bounds = source.approxQuantile(first, probs, 1.0 / (4 * n_buckets))
        bounds = sorted({float(b) for b in bounds if b is not None})
    else:
        bounds = []

    offset_col = offset if not isinstance(offset, (int, float)) else F.lit(offset)
    order = [F.col(c).asc_nulls_last() for c in order_by]
    if not bounds:
        # A single range: a table of known small size, numbered in one task.
        rank = F.row_number().over(Window.orderBy(*order))
        return df.withColumn(key_col, (offset_col + rank).cast("long"))

    splits = [float("-inf")] + bounds + [float("inf")]
    staged = df.withColumn(
        "__key_value", F.coalesce(F.col(first).cast("double"), F.lit(float("inf")))
    )
    bucketed = (
        Bucketizer(splits=splits, inputCol="__key_value", outputCol=_BUCKET)
        .transform(staged)
        .drop("__key_value")
        # Never null, also to the optimizer: a null check pushed below one of the two uses
        # of these rows would keep them from sharing their shuffles.
        .withColumn(_BUCKET, F.coalesce(F.col(_BUCKET).cast("int"), F.lit(0)))
    )

    # One row per range: a table of at most n_buckets rows, prefix-summed in
    # a single small task and broadcast back.
    starts = (
        bucketed.groupBy(_BUCKET)
        .count()
        .withColumn(
            _START,
            F.coalesce(
                F.sum("count").over(
                    Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("count")
    )

    within = Window.partitionBy(_BUCKET).orderBy(*order)
    # Ranked before the starts are added, so that these aren't shuffled with every row.
    return (
        bucketed.withColumn(key_col, F.row_number().over(within))
        .join(F.broadcast(starts), _BUCKET)
        .withColumn(key_col, (offset_col + F.col(_START) + F.col(key_col)).cast("long"))
        .drop(_BUCKET, _START)
    )


def max_key(df: DataFrame, key_col: str) -> DataFrame:
    """One-row DataFrame holding the largest key in use (0 for an empty table)."""
    return df.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long").alias("__max_key"))


def keys_above(
    existing: DataFrame,
    existing_key: str,
    new_rows: DataFrame,
    order_by: Sequence[str],
    key_col: str,
    buckets: int | None = None,
) -> DataFrame:
    """Number ``new_rows`` densely above the largest key of ``existing``.

    The maximum enters the plan as a scalar subquery, evaluated once.
    """
    top = max_key(existing, existing_key).scalar()
    return assign_surrogate_keys(new_rows, order_by, key_col, offset=top, buckets=buckets)
