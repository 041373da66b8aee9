"""Ends of life: retired patients and providers, and merged patient records.

A retirement closes an entity's current version without opening another; a
later change of the same entity opens a version again, even with unchanged
values. Changes and retirements are replayed together by date (within a day
changes first, each kind by change id), set-based like the plain replay in
``operators.incremental``: with all events of an entity in order, a change
opens a version when the event before it is a retirement, or differs in a
tracked attribute, or does not exist; and a version ends at the next event that
opens one or retires the entity.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.graph import connected_components
from wardstar.functions.keys import keys_above
from wardstar.operators.dimensions import patient_version, provider_version
from wardstar.operators.incremental import PATIENT_TRACKED, PROVIDER_TRACKED, distinct_changes
from wardstar.operators.readmission import readmission_columns
from wardstar.schemas import PATIENT_DIM_COLUMNS, PROVIDER_DIM_COLUMNS

_CURRENT, _CHANGE, _RETIREMENT = 0, 1, 2


def version_spans(
    current: DataFrame, changes: DataFrame, retirements: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """The current versions and the changes that open a version, each with
    ``__end``, the date it stops being current (null while it is).

    Rows keep the columns of ``changes``; those of a current version have a
    null ``change_id``.
    """
    events = (
        current.select(key, *tracked).withColumn("__kind", F.lit(_CURRENT))
        .unionByName(
            distinct_changes(changes).withColumn("__at", F.col("updated_date")).withColumn("__kind", F.lit(_CHANGE)),
            allowMissingColumns=True,
        )
        .unionByName(
            distinct_changes(retirements)
            .select(key, "change_id", F.col("retired_date").alias("__at"), F.lit(_RETIREMENT).alias("__kind")),
            allowMissingColumns=True,
        )
    )
    # The current version has no date here and sorts first.
    order = Window.partitionBy(key).orderBy(F.col("__at").asc_nulls_first(), "__kind", "change_id")
    before = F.lag(F.struct("__kind", *tracked)).over(order)
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"__before.{c}")) for c in tracked])
    opens = F.col("__before").isNull() | (F.col("__before.__kind") == _RETIREMENT) | differs
    return (
        events.withColumn("__before", before)
        .where((F.col("__kind") != _CHANGE) | opens)
        .withColumn("__end", F.lead("__at").over(order))
        .where(F.col("__kind") != _RETIREMENT)
        .drop("__before", "__at", "__kind")
    )


def _with_spans(
    dim: DataFrame, spans: DataFrame, opened: DataFrame, key: str, surrogate: str, columns: Sequence[str]
) -> DataFrame:
    """Close the dimension's current versions where ``spans`` says so and add
    the ``opened`` ones (carrying ``change_id`` and ``__end``) with keys above
    the largest in use."""
    ends = spans.where(F.col("change_id").isNull() & F.col("__end").isNotNull()).select(key, "__end")
    closes = F.col("is_current") & F.col("__end").isNotNull()
    kept = (
        dim.join(ends, key, "left")
        .withColumn("effective_end_date", F.when(closes, F.col("__end")).otherwise(F.col("effective_end_date")))
        .withColumn("is_current", F.col("is_current") & F.col("__end").isNull())
    )
    new = opened.withColumn("effective_end_date", F.col("__end")).withColumn("is_current", F.col("__end").isNull())
    keyed = keys_above(dim, surrogate, new, ["change_id"], surrogate)
    return kept.select(*columns).unionByName(keyed.select(*columns))


def patient_lifecycle(dim_patient: DataFrame, changes: DataFrame, retirements: DataFrame) -> DataFrame:
    """Every patient version after replaying changes and retirements."""
    spans = version_spans(dim_patient.where("is_current"), changes, retirements, "patient_id", PATIENT_TRACKED)
    opened = patient_version(
        spans.where(F.col("change_id").isNotNull()), F.col("updated_date"), carry=["change_id", "__end"]
    )
    return _with_spans(dim_patient, spans, opened, "patient_id", "patient_key", PATIENT_DIM_COLUMNS)


def provider_lifecycle(
    dim_provider: DataFrame, changes: DataFrame, retirements: DataFrame,
    specialties: DataFrame, departments: DataFrame,
) -> DataFrame:
    """Every provider version after replaying changes and retirements."""
    spans = version_spans(dim_provider.where("is_current"), changes, retirements, "provider_id", PROVIDER_TRACKED)
    opened = provider_version(
        spans.where(F.col("change_id").isNotNull()), specialties, departments, F.col("updated_date"),
        carry=["change_id", "__end"],
    )
    return _with_spans(dim_provider, spans, opened, "provider_id", "provider_key", PROVIDER_DIM_COLUMNS)


def merged_persons(retirements: DataFrame) -> DataFrame:
    """``patient_id`` and ``person_id``, the smallest id of the person, for
    every id that a merge names; merges hold in both directions and chain."""
    merges = retirements.where(F.col("merged_into").isNotNull()).select(
        F.col("patient_id").alias("src"), F.col("merged_into").alias("dst")
    )
    ids = merges.select(F.col("src").alias("patient_id")).unionByName(
        merges.select(F.col("dst").alias("patient_id"))
    )
    return connected_components(ids, merges, "patient_id").withColumnRenamed("component", "person_id")


def merged_patient_readmissions(encounters: DataFrame, retirements: DataFrame) -> DataFrame:
    """Readmissions per person instead of per patient record.

    One row per completed stay with a patient and an admission time. Only the
    stays of merged persons are looked up again; ``was_hidden`` marks the
    readmissions that their separate records did not show.
    """
    by_record = readmission_columns(encounters)
    persons = merged_persons(retirements)
    by_person = readmission_columns(
        encounters.join(persons, "patient_id").withColumn("patient_id", F.col("person_id"))
    )
    found = ["previous_discharge_date", "days_since_last_discharge", "is_readmission"]
    merged = by_person.select(
        "encounter_id", F.col("patient_id").alias("person_id"), F.struct(*found).alias("__person")
    )
    best = F.coalesce("__person", F.struct(*found))
    return by_record.join(merged, "encounter_id", "left").select(
        "encounter_id", "patient_id", F.coalesce("person_id", "patient_id").alias("person_id"),
        *[best[c].alias(c) for c in found],
        (best["is_readmission"] & ~F.col("is_readmission")).alias("was_hidden"),
    )
