"""Prior-stay logic: previous discharge, 30-day readmission and episodes.

A *completed stay* is an encounter whose type is exactly ``Inpatient`` (case
and blanks matter) and whose discharge time is known. A stay's previous
discharge is the latest discharge among the same patient's completed stays
strictly before its admission. Overlapping, nested and back-to-back stays
all count, which is why a plain ``lag`` over admissions is wrong; the lookup
is an as-of search over discharge times instead (see ``functions.asof``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.asof import nearest_point
from wardstar.functions.dates import calendar_days
from wardstar.functions.graph import connected_components

READMISSION_WINDOW_DAYS = 30
INPATIENT = "Inpatient"


def is_completed_stay() -> Column:
    return (F.col("encounter_type") == F.lit(INPATIENT)) & F.col("discharge_date").isNotNull()


def completed_stays(encounters: DataFrame) -> DataFrame:
    """Completed stays: exact ``Inpatient`` type and a known discharge."""
    return encounters.where(is_completed_stay())


def previous_discharge(encounters: DataFrame) -> DataFrame:
    """For each completed stay with a patient and an admission time: the
    patient's latest completed-stay discharge strictly before the admission,
    and the calendar days since it (null when there is none).

    Every source encounter takes part, whether or not it is later loaded. A
    stay discharged before its own admission may be its own predecessor.
    """
    stays = completed_stays(encounters).select(
        "encounter_id", "patient_id", "encounter_date", "discharge_date"
    )
    probes = stays.where(F.col("patient_id").isNotNull() & F.col("encounter_date").isNotNull())
    found = nearest_point(
        probes.select("encounter_id", "patient_id", "encounter_date"),
        stays.select("patient_id", "discharge_date"),
        keys=["patient_id"],
        probe_time="encounter_date",
        point_time="discharge_date",
        out_col="previous_discharge_date",
        direction="backward",
        strict=True,
    )
    return found.select(
        "encounter_id",
        "patient_id",
        "previous_discharge_date",
        calendar_days(F.col("previous_discharge_date"), F.col("encounter_date"))
        .cast("int")
        .alias("days_since_last_discharge"),
    )


def readmission_columns(encounters: DataFrame, days: int = READMISSION_WINDOW_DAYS) -> DataFrame:
    """Previous discharge, days since and the readmission flag per completed
    stay (only stays with a patient and admission time appear)."""
    prev = previous_discharge(encounters)
    return prev.withColumn(
        "is_readmission",
        F.coalesce(F.col("days_since_last_discharge") <= F.lit(days), F.lit(False)),
    )


def readmission_flag(encounters: DataFrame, days: int = READMISSION_WINDOW_DAYS) -> DataFrame:
    """One row per encounter: true exactly for completed stays whose previous
    discharge lies at most ``days`` calendar days before admission; never null."""
    flags = readmission_columns(encounters, days).select("encounter_id", "is_readmission")
    return (
        encounters.select("encounter_id")
        .join(flags, "encounter_id", "left")
        .select("encounter_id", F.coalesce("is_readmission", F.lit(False)).alias("is_readmission"))
    )


def readmission_episodes(encounters: DataFrame, days: int = READMISSION_WINDOW_DAYS) -> DataFrame:
    """Group completed stays into readmission episodes.

    A readmission is linked to every completed stay of the same patient whose
    discharge equals its previous discharge; episodes are the connected groups
    under these links. Stays sharing one discharge instant are linked through
    a single representative, so no group is expanded into all its pairs.
    Returns encounter_id, patient_id, episode_id (smallest encounter_id in the
    episode), episode_size and position (by admission, then encounter_id).
    """
    cols = readmission_columns(encounters, days)
    stays = (
        completed_stays(encounters)
        .select("encounter_id", "patient_id", "encounter_date", "discharge_date")
        .join(cols.select("encounter_id", "previous_discharge_date", "is_readmission"), "encounter_id")
    )
    # One representative stay per (patient, discharge instant).
    same_discharge = stays.groupBy("patient_id", "discharge_date").agg(
        F.min("encounter_id").alias("rep")
    )
    # Stays with one discharge instant belong together only if a readmission refers to it.
    referred = (
        stays.where(F.col("is_readmission"))
        .select("patient_id", F.col("previous_discharge_date").alias("discharge_date"))
        .distinct()
    )
    same_discharge = same_discharge.join(referred, ["patient_id", "discharge_date"], "left_semi")
    to_rep = stays.join(same_discharge, ["patient_id", "discharge_date"]).select(
        F.col("encounter_id").alias("src"), F.col("rep").alias("dst")
    )
    readmit_links = (
        stays.where(F.col("is_readmission"))
        .join(
            same_discharge.withColumnRenamed("discharge_date", "previous_discharge_date"),
            ["patient_id", "previous_discharge_date"],
        )
        .select(F.col("encounter_id").alias("src"), F.col("rep").alias("dst"))
    )
    labels = connected_components(
        stays.select(F.col("encounter_id").alias("id")),
        to_rep.unionByName(readmit_links),
        vertex_col="id",
    ).withColumnRenamed("id", "encounter_id")

    episodes = stays.select("encounter_id", "patient_id", "encounter_date").join(
        labels, "encounter_id"
    ).withColumn("__day", F.unix_date(F.to_date("encounter_date")))
    # Rank within (episode, day), then add the stays of the episode's earlier
    # days; the day window holds one row per day of an episode, so even a
    # very long episode is numbered by many tasks.
    per_day = episodes.groupBy("component", "__day").agg(F.count(F.lit(1)).alias("__n"))
    by_day = Window.partitionBy("component").orderBy("__day")
    offsets = per_day.select(
        "component", "__day",
        F.coalesce(F.sum("__n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__before"),
        F.sum("__n").over(Window.partitionBy("component")).alias("episode_size"),
    )
    same_day = Window.partitionBy("component", "__day").orderBy("encounter_date", "encounter_id")
    return episodes.withColumn("__rank", F.row_number().over(same_day)).join(
        offsets, ["component", "__day"]
    ).select(
        "encounter_id",
        "patient_id",
        F.col("component").alias("episode_id"),
        F.col("episode_size").cast("long"),
        (F.col("__before") + F.col("__rank")).cast("int").alias("position"),
    )
