"""Changes between two full extracts of a table whose rows carry no change date.

Both extracts are cut into ranges of ids, and each range gets one digest over
all values of its rows. Most ranges are equal between two days; only the rows
of ranges whose digests differ are joined and compared value by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.session import scratch_path

#: Neighbouring ids that share a digest.
RANGE_IDS = 1024


def range_digests(rows: DataFrame, key: str, columns: list[str], range_ids: int = RANGE_IDS) -> DataFrame:
    """``id_range``, the number of its rows and two order-free 64-bit digests."""
    # Hashes skip nulls, so which values are null is hashed as well.
    values = [F.col(key), *(F.col(c) for c in columns), *(F.col(c).isNull() for c in columns)]
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), *values)).alias(f"digest_{seed}") for seed in (1, 2)]
    return rows.groupBy(_range_of(key, range_ids).alias("id_range")).agg(F.count(F.lit(1)).alias("n"), *digests)


def _range_of(key: str, range_ids: int) -> Column:
    return F.floor(F.col(key) / range_ids)


def extract_changes(old: DataFrame, new: DataFrame, key: str, range_ids: int = RANGE_IDS) -> DataFrame:
    """One row per ``key`` whose row isn't equal in both extracts.

    ``change`` is ``inserted``, ``deleted`` or ``changed``; ``changed_columns``
    names the differing columns of a changed row in table order, joined by
    commas, else null; the other columns hold the new values (nulls for a deleted
    row), ready for a refresh. Null equals null; case, blanks and Unicode form
    count. The extracts have the same columns, and ``key`` is unique in each.
    """
    spark = new.sparkSession
    columns = [c for c in new.columns if c != key]
    before, after = (range_digests(rows, key, columns, range_ids) for rows in (old, new))
    equal = after.join(before, after.columns, "left_semi").select("id_range")
    ranges = before.select("id_range").union(after.select("id_range")).distinct()
    # Stored, so that the planner knows how few ranges are left.
    path = scratch_path(spark, "differing-ranges")
    ranges.join(equal, "id_range", "left_anti").write.parquet(path)
    differing = spark.read.schema(ranges.schema).parquet(path)

    def left_over(rows: DataFrame, name: str) -> DataFrame:
        kept = rows.withColumn("__range", _range_of(key, range_ids)).join(
            differing, F.col("__range") == F.col("id_range"), "left_semi"
        )
        return kept.select(key, F.struct(*columns).alias(name))

    both = left_over(old, "__old").join(left_over(new, "__new"), key, "full")
    differs = F.array_compact(
        F.array(*(F.when(~F.col(f"__old.{c}").eqNullSafe(F.col(f"__new.{c}")), F.lit(c)) for c in columns))
    )
    change = (
        F.when(F.col("__old").isNull(), "inserted")
        .when(F.col("__new").isNull(), "deleted")
        .when(F.size(differs) > 0, "changed")
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            key,
            "change",
            F.when(F.col("change") == "changed", F.array_join(differs, ",")).alias("changed_columns"),
            "__new.*",
        )
    )
