"""Provider versions on two time axes: when they held and when they became known.

A notice can arrive after a later one, for example when a move is entered
three months late. The versioned dimension then shows the corrected history,
but no longer what reports written before the correction were based on. Here a
late notice splits the version it falls into, and the version as it was known
before stays, with the day on which it was corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.operators.incremental import PROVIDER_TRACKED, distinct_changes


def known_provider_versions(providers: DataFrame, notices: DataFrame) -> DataFrame:
    """``provider_id``, the tracked attributes, ``valid_from``, ``valid_to``,
    ``known_from`` and ``known_to`` of every version ever believed.

    ``providers`` is the state before all notices: valid and known from the
    start (null). A notice holds from its ``updated_date`` and is known from its
    ``known_date``; among the notices known on a day, the one with the highest
    ``change_id`` decides. A null ``valid_to`` or ``known_to`` is still open.

    Every notice of a provider is looked at once per day on which something about
    that provider became known. Notices are master data, a few per provider.
    """
    cols = ["provider_id", *PROVIDER_TRACKED]
    always = F.to_date(F.lit("0001-01-01"))
    known = providers.select(*cols, F.lit(-1).cast("long").alias("change_id"), always.alias("valid_from"), always.alias("known")).unionByName(
        distinct_changes(notices).select(
            *cols, "change_id", F.col("updated_date").alias("valid_from"), F.col("known_date").alias("known")
        )
    )
    days = known.select("provider_id", F.col("known").alias("day")).distinct()
    higher = Window.partitionBy("provider_id", "day").orderBy("change_id").rowsBetween(1, Window.unboundedFollowing)
    believed = known.join(days, "provider_id").where(F.col("known") <= F.col("day")).withColumn(
        "valid_to", F.min("valid_from").over(higher)
    )
    # The end of a version only moves forward in time as notices arrive.
    next_belief = Window.partitionBy("provider_id", "change_id").orderBy("known_from")
    return (
        believed.groupBy(*cols, "change_id", "valid_from", "valid_to")
        .agg(F.min("day").alias("known_from"))
        .withColumn("known_to", F.lead("known_from").over(next_belief))
        .where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
        .select(
            *cols,
            F.nullif("valid_from", always).alias("valid_from"),
            "valid_to",
            F.nullif("known_from", always).alias("known_from"),
            "known_to",
        )
    )


def versions_known_on(versions: DataFrame, day: F.Column) -> F.Column:
    """Condition for the versions that were believed at the end of ``day``."""
    return (F.col("known_from").isNull() | (F.col("known_from") <= day)) & (
        F.col("known_to").isNull() | (day < F.col("known_to"))
    )


def restated_specialties(current: DataFrame, encounters: DataFrame, versions: DataFrame) -> DataFrame:
    """Encounters with the specialty known at admission and the one known today.

    ``current`` is the provider lookup with all notices applied. ``restated`` marks
    encounters whose specialty a later notice corrected; null equals null.
    """
    day = F.to_date("encounter_date")
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= day)) & (
        F.col("valid_to").isNull() | (day < F.col("valid_to"))
    )
    then = versions.withColumnsRenamed({"provider_id": "__provider", "specialty_id": "specialty_then"})
    same = (F.col("provider_id") == F.col("__provider")) & held & versions_known_on(then, day)
    return (
        current.select("encounter_id", "provider_id", F.col("specialty_id").alias("specialty_now"))
        .join(encounters.select("encounter_id", "encounter_date"), "encounter_id")
        .join(then, same, "left")
        .select(
            "encounter_id",
            "provider_id",
            "specialty_then",
            "specialty_now",
            (~F.col("specialty_then").eqNullSafe(F.col("specialty_now"))).alias("restated"),
        )
    )
