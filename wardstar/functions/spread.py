"""Work that takes much more memory than its rows take in a shuffle.

Adaptive execution merges shuffle partitions up to a size that it reads off the
compressed rows. Ids, dates and repeated names shrink to a tenth, so a task that
has to sort or hash such rows may get many times more than it can hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` to exactly ``spark.sql.shuffle.partitions`` tasks, which
    adaptive execution doesn't merge. Joins, windows and aggregations by the same
    keys follow without another shuffle."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), *keys)
