"""Continuous inpatient periods: stays that overlap, nest or touch, merged.

A transfer between departments is often booked as two stays, the second one
starting where the first one ends. Counted as stays, it looks like a
readmission on the day of discharge; merged into one period, it doesn't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.asof import nearest_point
from wardstar.functions.dates import calendar_days
from wardstar.operators.readmission import READMISSION_WINDOW_DAYS, completed_stays


def merge_intervals(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Union of the closed intervals ``[start, end]`` of each ``key``.

    Returns one row per merged interval: ``key``, ``period_start``,
    ``period_end``, ``intervals`` (how many it was made from) and
    ``previous_period_end``. Intervals that share a single instant are merged.
    Rows with a null key, start or end, or an end before the start, are left out.

    An interval opens a new period when it starts after everything before it
    has ended. That running maximum is taken inside each start day and carried
    from day to day, so a key with very many intervals is spread over its days.
    """
    day = F.unix_date(F.to_date(start))
    spans = df.where((F.col(start) <= F.col(end)) & F.col(key).isNotNull()).select(
        key, start, end, day.alias("__day")
    )
    same_day = Window.partitionBy(key, "__day").orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        spans.groupBy(key, "__day")
        .agg(F.max(end).alias("__day_end"))
        .select(key, "__day", F.max("__day_end").over(earlier_days).alias("__carried"))
    )
    reached = F.greatest(F.max(end).over(same_day), F.col("__carried"))
    marked = (
        spans.join(days, [key, "__day"])
        .withColumn("__reached", reached)
        .withColumn("__opens", F.col("__reached").isNull() | (F.col(start) > F.col("__reached")))
    )
    placed = nearest_point(
        marked.drop("__day", "__carried"),
        marked.where("__opens").select(key, F.col(start).alias("__opening")),
        keys=[key],
        probe_time=start,
        point_time="__opening",
        out_col="period_start",
        direction="backward",
        strict=False,
    )
    return placed.groupBy(key, "period_start").agg(
        F.max(end).alias("period_end"),
        F.count(F.lit(1)).alias("intervals"),
        F.max(F.when(F.col("__opens"), F.col("__reached"))).alias("previous_period_end"),
    )


def inpatient_periods(encounters: DataFrame, days: int = READMISSION_WINDOW_DAYS) -> DataFrame:
    """One row per patient and continuous inpatient period.

    Completed stays of a known patient count, but for those discharged before
    their own admission. A period is a readmission when the patient's period
    before it ended at most ``days`` calendar days earlier.
    """
    periods = merge_intervals(completed_stays(encounters), "patient_id", "encounter_date", "discharge_date")
    since = calendar_days(F.col("previous_period_end"), F.col("period_start"))
    return periods.select(
        "patient_id",
        "period_start",
        "period_end",
        F.col("intervals").alias("stays"),
        calendar_days(F.col("period_start"), F.col("period_end")).cast("int").alias("period_days"),
        "previous_period_end",
        F.coalesce(since <= days, F.lit(False)).alias("is_readmission"),
    )
