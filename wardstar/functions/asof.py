"""As-of lookups: the nearest earlier (or later) point in time per key.

Spark has no as-of join. A window partitioned by the key alone would put a
very busy key (one patient with a third of all visits) into a single task, and
a self-join with a range condition emits every pair inside the key. Instead
the lookup is split in two levels over day buckets:

1. within a (key, day) group, a running max (or min) over the time-ordered
   union of probes and points answers for points of the same day;
2. per (key, day) the day's extreme point is aggregated, and a running max
   (or min) over the days of the key answers for all earlier (later) days.

Level 1 groups hold one key's events of one day; level 2 groups hold one row
per day on which the key has events, a number bounded by the time span of the
data rather than by its volume. The answer is the greater (lesser) of both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_T = "__asof_t"
_TAG = "__asof_tag"
_DAY = "__asof_day"
_ROW = "__asof_row"


def nearest_point(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    point_time: str,
    out_col: str,
    direction: str = "backward",
    strict: bool = True,
) -> DataFrame:
    """For every probe, the nearest point time on the same ``keys``.

    ``direction="backward"``: the latest point time before the probe time
    (``<`` when ``strict``, else ``<=``). ``"forward"``: the earliest point
    time after it. Probes keep all their columns and gain ``out_col`` (null
    when no point qualifies). Probes or points with a null key or time match
    nothing; probes with a null key or time are returned with a null result.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    keys = list(keys)
    backward = direction == "backward"

    usable = F.lit(True)
    for k in keys:
        usable = usable & F.col(k).isNotNull()
    probe_ok = usable & F.col(probe_time).isNotNull()

    valid_probes = probes.where(probe_ok)
    other_probes = probes.where(~probe_ok | probe_ok.isNull())

    pts = (
        points.where(usable & F.col(point_time).isNotNull())
        .select(*keys, F.col(point_time).alias(_T))
        .withColumn(_DAY, F.unix_date(F.to_date(_T)))
    )
    prb = valid_probes.withColumn(_T, F.col(probe_time)).withColumn(
        _DAY, F.unix_date(F.to_date(_T))
    )

    # Tag order decides strictness: with the probe first at equal times, a
    # point at the same instant is not yet seen by the running aggregate.
    probe_tag, point_tag = (0, 1) if strict else (1, 0)
    events = prb.withColumn(_TAG, F.lit(probe_tag)).unionByName(
        pts.withColumn(_TAG, F.lit(point_tag)), allowMissingColumns=True
    )
    point_t = F.when(F.col(_TAG) == point_tag, F.col(_T))
    time_order = F.col(_T).asc() if backward else F.col(_T).desc()
    same_day = (
        Window.partitionBy(*keys, _DAY)
        .orderBy(time_order, F.col(_TAG).asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    level1 = (F.max if backward else F.min)(point_t).over(same_day)
    within = events.withColumn(_ROW, level1).where(F.col(_TAG) == probe_tag).drop(_TAG)

    # Level 2: one row per (key, day) carrying that day's extreme point (null
    # on days with probes only), in one aggregation with map-side partial
    # results, so a busy key's day is reduced before it is shuffled.
    days = events.groupBy(*keys, _DAY).agg((F.max if backward else F.min)(point_t).alias("__day_point"))
    if backward:
        other_days = Window.partitionBy(*keys).orderBy(_DAY).rowsBetween(
            Window.unboundedPreceding, -1
        )
        across = days.withColumn("__across", F.max("__day_point").over(other_days))
    else:
        other_days = Window.partitionBy(*keys).orderBy(_DAY).rowsBetween(
            1, Window.unboundedFollowing
        )
        across = days.withColumn("__across", F.min("__day_point").over(other_days))
    across = across.select(*keys, _DAY, "__across")

    pick = F.greatest if backward else F.least
    answered = (
        within.join(across, [*keys, _DAY], "left")
        .withColumn(out_col, pick(F.col(_ROW), F.col("__across")))
        .drop(_ROW, "__across", _DAY, _T)
    )
    missing = other_probes.withColumn(out_col, F.lit(None).cast(pts.schema[_T].dataType))
    return answered.unionByName(missing)
