"""The encounter fact and its two bridges, full load.

Plan shape of :func:`fact_encounters`: the child tables (diagnosis links,
procedure links, claims) are aggregated per encounter *before* joining, so no
child multiplies another; the aggregates and the readmission lookup all meet
the encounter rows on ``encounter_id``. The fixed-size dimensions are
broadcast; the patient and provider dimensions grow with the data and are
left to adaptive execution, which broadcasts them while small and otherwise
shuffles, splitting partitions of busy patients or providers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.dates import as_column, calendar_days, date_key, month_name
from wardstar.functions.keys import assign_surrogate_keys
from wardstar.operators.readmission import INPATIENT, readmission_columns
from wardstar.schemas import FACT_COLUMNS, MONEY


def dimension_key_lookup(
    encounters: DataFrame,
    patients: DataFrame,
    providers: DataFrame,
    specialties: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Encounters whose patient, provider, provider's specialty, own
    department and type all resolve; every other encounter is dropped.

    Returns the matched ids unchanged. Null ids never match.
    """
    return (
        encounters.where(F.col("encounter_date").isNotNull() & F.col("encounter_type").isNotNull())
        .select("encounter_id", "patient_id", "provider_id", "department_id", "encounter_type")
        .join(patients.select("patient_id"), "patient_id", "left_semi")
        .join(providers.select("provider_id", "specialty_id"), "provider_id")
        .join(F.broadcast(specialties.select("specialty_id")), "specialty_id", "left_semi")
        .join(F.broadcast(departments.select("department_id")), "department_id", "left_semi")
        .select("encounter_id", "patient_id", "provider_id", "specialty_id", "department_id",
                "encounter_type")
    )


def attribute_columns() -> list:
    """Derived encounter columns, as expressions over an encounter row."""
    return [
        date_key(F.col("encounter_date")).alias("encounter_date_key"),
        date_key(F.col("discharge_date")).alias("discharge_date_key"),
        calendar_days(F.col("encounter_date"), F.col("discharge_date"))
        .cast("int")
        .alias("length_of_stay_days"),
        F.year("encounter_date").alias("encounter_year"),
        F.month("encounter_date").alias("encounter_month"),
        month_name(F.col("encounter_date")).alias("encounter_month_name"),
        F.col("encounter_type").alias("encounter_type_name"),
        (F.col("encounter_type") == F.lit(INPATIENT)).alias("is_inpatient"),
    ]


def encounter_attributes(encounters: DataFrame) -> DataFrame:
    """Date keys, stay length in calendar days, calendar parts and the
    inpatient flag for every encounter (no join, no shuffle)."""
    return encounters.select("encounter_id", *attribute_columns())


def link_counts(encounter_diagnoses: DataFrame, encounter_procedures: DataFrame):
    """Per-encounter link row counts, aggregated before any join."""
    dx = encounter_diagnoses.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("diagnosis_count"))
    px = encounter_procedures.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("procedure_count"))
    return dx, px


def encounter_code_counts(
    encounters: DataFrame, encounter_diagnoses: DataFrame, encounter_procedures: DataFrame
) -> DataFrame:
    """Diagnosis and procedure link rows per encounter, 0 when none. Every
    link row counts; links of unknown encounters appear nowhere."""
    dx, px = link_counts(encounter_diagnoses, encounter_procedures)
    return (
        encounters.select("encounter_id")
        .join(dx, "encounter_id", "left")
        .join(px, "encounter_id", "left")
        .select(
            "encounter_id",
            F.coalesce("diagnosis_count", F.lit(0)).cast("long").alias("diagnosis_count"),
            F.coalesce("procedure_count", F.lit(0)).cast("long").alias("procedure_count"),
        )
    )


def billing_totals(billing: DataFrame, *more: Column) -> DataFrame:
    """Per-encounter claim totals over every claim, whatever its status, and
    ``more`` aggregates of the same claims."""
    return billing.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
        F.sum("claim_amount").alias("total_claim_amount"),
        F.sum("allowed_amount").alias("total_allowed_amount"),
        F.count(F.lit(1)).alias("billing_count"),
        *more,
    )


def billing_columns() -> list:
    """Billing measures after a left join to :func:`billing_totals`: zero when
    nothing is billed, and money narrowed back to ``decimal(12,2)`` (raising,
    under ANSI mode, if a total no longer fits)."""
    zero = F.lit(0).cast(MONEY)
    return [
        F.coalesce(F.col("total_claim_amount"), zero).cast(MONEY).alias("total_claim_amount"),
        F.coalesce(F.col("total_allowed_amount"), zero).cast(MONEY).alias("total_allowed_amount"),
        F.coalesce(F.col("billing_count"), F.lit(0)).cast("long").alias("billing_count"),
    ]


def billing_rollup(encounters: DataFrame, billing: DataFrame) -> DataFrame:
    """Claimed and allowed totals and claim count per encounter, 0 if unbilled."""
    return (
        encounters.select("encounter_id")
        .join(billing_totals(billing), "encounter_id", "left")
        .select("encounter_id", *billing_columns())
    )


def keyed_encounters(encounters: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Encounters with their five dimension keys; misses are dropped.

    The patient and provider come from their current versions; the specialty
    is the provider's, the department the encounter's own.
    """
    patient = dims["dim_patient"].where(F.col("is_current")).select("patient_id", "patient_key")
    provider = dims["dim_provider"].where(F.col("is_current")).select(
        "provider_id", "provider_key", F.col("specialty_id").alias("provider_specialty_id")
    )
    specialty = dims["dim_specialty"].select(
        F.col("specialty_id").alias("provider_specialty_id"), "specialty_key", "specialty_name"
    )
    department = dims["dim_department"].select("department_id", "department_key")
    etype = dims["dim_encounter_type"].select(
        F.col("encounter_type_name").alias("encounter_type"), "encounter_type_key"
    )
    return (
        encounters.where(F.col("encounter_date").isNotNull())
        # Types are few: a shuffle by type would give each type's encounters to one task.
        .join(F.broadcast(etype), "encounter_type")
        .join(F.broadcast(department), "department_id")
        .join(provider, "provider_id")
        .join(F.broadcast(specialty), "provider_specialty_id")
        .join(patient, "patient_id")
    )


def assemble_fact(
    keyed: DataFrame,
    all_encounters: DataFrame,
    encounter_diagnoses: DataFrame,
    encounter_procedures: DataFrame,
    billing: DataFrame,
    load_date="2023-01-01",
) -> DataFrame:
    """Fact rows for already keyed encounters.

    Readmission columns are computed over ``all_encounters`` (every source
    stay counts as a predecessor, loaded or not) and null for other rows.
    """
    dx, px = link_counts(encounter_diagnoses, encounter_procedures)
    readmit = readmission_columns(all_encounters).drop("patient_id")
    joined = (
        keyed.join(dx, "encounter_id", "left")
        .join(px, "encounter_id", "left")
        .join(billing_totals(billing), "encounter_id", "left")
        .join(readmit, "encounter_id", "left")
    )
    return joined.select(
        F.col("encounter_id").alias("encounter_key"),
        "encounter_id", "patient_key", "provider_key", "specialty_key", "department_key",
        "encounter_type_key", "encounter_date", "discharge_date", "specialty_name",
        *attribute_columns(),
        F.coalesce("diagnosis_count", F.lit(0)).cast("long").alias("diagnosis_count"),
        F.coalesce("procedure_count", F.lit(0)).cast("long").alias("procedure_count"),
        *billing_columns(),
        "previous_discharge_date",
        F.coalesce("is_readmission", F.lit(False)).alias("is_readmission"),
        "days_since_last_discharge",
        as_column(load_date).cast("date").alias("load_date"),
        F.lit(None).cast("timestamp_ntz").alias("last_updated"),
    ).select(*FACT_COLUMNS)


def fact_encounters(
    src: dict[str, DataFrame], dims: dict[str, DataFrame], load_date="2023-01-01"
) -> DataFrame:
    """One fact row per encounter accepted by the dimension lookup."""
    keyed = keyed_encounters(src["encounters"], dims)
    return assemble_fact(
        keyed, src["encounters"], src["encounter_diagnoses"], src["encounter_procedures"],
        src["billing"], load_date,
    )


def _distinct_links(links: DataFrame, *columns: str) -> DataFrame:
    """Links without repeats, dealt by encounter: repeats meet where the encounter's fact
    row arrives too, so that the links are shuffled once for both."""
    known = links.where(F.col("encounter_id").isNotNull())
    return known.select("encounter_id", *columns).repartition("encounter_id").distinct()


def diagnosis_links(
    encounter_diagnoses: DataFrame, fact: DataFrame, dim_diagnosis: DataFrame
) -> DataFrame:
    """Distinct (encounter, diagnosis, sequence) links of loaded encounters
    and known codes, with the surrogate keys of both."""
    return (
        _distinct_links(encounter_diagnoses, "diagnosis_id", "diagnosis_sequence")
        .join(F.broadcast(dim_diagnosis.select("diagnosis_id", "diagnosis_key")), "diagnosis_id")
        .join(fact.select("encounter_id", "encounter_key"), "encounter_id")
    )


def bridge_diagnoses(
    encounter_diagnoses: DataFrame, fact: DataFrame, dim_diagnosis: DataFrame
) -> DataFrame:
    """The :func:`diagnosis_links` with a bridge key."""
    links = diagnosis_links(encounter_diagnoses, fact, dim_diagnosis)
    keyed = assign_surrogate_keys(
        links, ["encounter_id", "diagnosis_id", "diagnosis_sequence"], "bridge_diagnosis_key",
        bounds_from=encounter_diagnoses.select("encounter_id"),
    )
    return keyed.select("bridge_diagnosis_key", "encounter_key", "diagnosis_key", "encounter_id",
                        "diagnosis_id", "diagnosis_sequence")


def procedure_links(
    encounter_procedures: DataFrame, fact: DataFrame, dim_procedure: DataFrame
) -> DataFrame:
    """Distinct (encounter, procedure, date) links of loaded encounters and
    known codes, with the surrogate keys of both; repeated links collapse to one row."""
    return (
        _distinct_links(encounter_procedures, "procedure_id", "procedure_date")
        .join(F.broadcast(dim_procedure.select("procedure_id", "procedure_key")), "procedure_id")
        .join(fact.select("encounter_id", "encounter_key"), "encounter_id")
    )


def bridge_procedures(
    encounter_procedures: DataFrame, fact: DataFrame, dim_procedure: DataFrame
) -> DataFrame:
    """The :func:`procedure_links` with a bridge key."""
    links = procedure_links(encounter_procedures, fact, dim_procedure)
    keyed = assign_surrogate_keys(
        links, ["encounter_id", "procedure_id", "procedure_date"], "bridge_procedure_key",
        bounds_from=encounter_procedures.select("encounter_id"),
    )
    return keyed.select("bridge_procedure_key", "encounter_key", "procedure_key", "encounter_id",
                        "procedure_id", "procedure_date")
