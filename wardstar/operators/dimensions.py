"""Dimension tables of the star schema, full load.

Reference tables (specialties, departments, code systems) are copied with a
surrogate key; patients and providers become the first version of a Type 2
(versioned) dimension. Values are copied exactly as the sources hold them:
blanks, case and Unicode forms are data quality findings, not something a
load should silently repair.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.dates import (
    age_band,
    as_column,
    completed_years,
    date_key,
    day_name,
    month_name,
)
from wardstar.functions.keys import assign_surrogate_keys
from wardstar.schemas import PATIENT_DIM_COLUMNS, PROVIDER_DIM_COLUMNS


def dim_date(spark: SparkSession, start="2018-01-01", end="2027-12-31") -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive.

    Generated with ``spark.range`` so the days are produced in parallel. The
    week is ISO (weeks start on Monday), ``day_of_week_number`` runs from
    Monday = 1 to Sunday = 7 and Saturday and Sunday are the weekend.
    """
    first = dt.date.fromisoformat(start) if isinstance(start, str) else start
    last = dt.date.fromisoformat(end) if isinstance(end, str) else end
    n_days = (last - first).days + 1
    day = F.date_add(F.lit(first), F.col("id").cast("int"))
    weekday = F.weekday(F.col("calendar_date")) + 1
    return (
        spark.range(n_days)
        .select(day.alias("calendar_date"))
        .select(
            date_key(F.col("calendar_date")).alias("date_key"),
            "calendar_date",
            F.year("calendar_date").alias("year"),
            F.month("calendar_date").alias("month"),
            month_name(F.col("calendar_date")).alias("month_name"),
            F.quarter("calendar_date").alias("quarter"),
            F.dayofmonth("calendar_date").alias("day"),
            day_name(F.col("calendar_date")).alias("day_of_week"),
            weekday.cast("int").alias("day_of_week_number"),
            F.weekofyear("calendar_date").alias("week_of_year"),
            (weekday >= 6).alias("is_weekend"),
        )
    )


def calendar_years(encounters: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last day of the years the admissions and discharges cover
    (two dates reach the driver); None when there are no dates."""
    row = encounters.agg(
        F.least(F.min("encounter_date"), F.min("discharge_date")).alias("lo"),
        F.greatest(F.max("encounter_date"), F.max("discharge_date")).alias("hi"),
    ).first()
    if row["lo"] is None:
        return None
    return dt.date(row["lo"].year, 1, 1), dt.date(row["hi"].year, 12, 31)


def dim_date_for(encounters: DataFrame) -> DataFrame:
    """The calendar dimension spanning the encounters' years (empty when
    there are none)."""
    span = calendar_years(encounters)
    start, end = span if span else (dt.date(2000, 1, 2), dt.date(2000, 1, 1))
    return dim_date(encounters.sparkSession, start, end)


def dim_specialty(specialties: DataFrame) -> DataFrame:
    """Specialties with a surrogate key; a fixed-size table, keyed in one task."""
    keyed = assign_surrogate_keys(specialties, ["specialty_id"], "specialty_key", buckets=1)
    return keyed.select("specialty_key", "specialty_id", "specialty_name", "specialty_code")


def dim_department(departments: DataFrame) -> DataFrame:
    """Departments with a surrogate key; nulls and zero capacity kept."""
    keyed = assign_surrogate_keys(departments, ["department_id"], "department_key", buckets=1)
    return keyed.select("department_key", "department_id", "department_name", "floor", "capacity")


def dim_encounter_type(encounters: DataFrame) -> DataFrame:
    """One keyed row per distinct non-null encounter type, compared exactly."""
    names = (
        encounters.where(F.col("encounter_type").isNotNull())
        .select(F.col("encounter_type").alias("encounter_type_name"))
        .distinct()
    )
    keyed = assign_surrogate_keys(names, ["encounter_type_name"], "encounter_type_key", buckets=1)
    return keyed.select("encounter_type_key", "encounter_type_name")


def dim_diagnosis(diagnoses: DataFrame) -> DataFrame:
    """Diagnosis codes with a surrogate key; rows without a code are left out."""
    rows = diagnoses.where(F.col("icd10_code").isNotNull())
    keyed = assign_surrogate_keys(rows, ["diagnosis_id"], "diagnosis_key", buckets=1)
    return keyed.select("diagnosis_key", "diagnosis_id", "icd10_code", "icd10_description")


def dim_procedure(procedures: DataFrame) -> DataFrame:
    """Procedure codes with a surrogate key; codes stay text (leading zeros)."""
    rows = procedures.where(F.col("cpt_code").isNotNull())
    keyed = assign_surrogate_keys(rows, ["procedure_id"], "procedure_key", buckets=1)
    return keyed.select("procedure_key", "procedure_id", "cpt_code", "cpt_description")


def patient_version(rows: DataFrame, start, carry=(), age_at=None) -> DataFrame:
    """Patient attributes as a new current version starting at ``start``.

    ``start`` is a date or a date Column; age and age band are taken at
    ``age_at`` (default: the start). ``carry`` lists extra columns to keep.
    """
    start_col = as_column(start)
    age_col = as_column(age_at) if age_at is not None else start_col
    return rows.select(
        "patient_id", "first_name", "last_name", "gender", "date_of_birth",
        completed_years(F.col("date_of_birth"), age_col).alias("age"),
        "mrn",
        start_col.cast("date").alias("effective_start_date"),
        *carry,
    ).select(
        "patient_id", "first_name", "last_name", "gender", "date_of_birth", "age",
        age_band(F.col("age")).alias("age_group"),
        "mrn", "effective_start_date",
        F.lit(None).cast("date").alias("effective_end_date"),
        F.lit(True).alias("is_current"),
        *carry,
    )


def dim_patient(patients: DataFrame, as_of="2023-01-01") -> DataFrame:
    """First version of every patient, with age and age band at ``as_of``."""
    versions = patient_version(patients, as_of)
    keyed = assign_surrogate_keys(versions, ["patient_id"], "patient_key")
    return keyed.select(*PATIENT_DIM_COLUMNS)


def provider_version(
    rows: DataFrame, specialties: DataFrame, departments: DataFrame, start, carry=()
) -> DataFrame:
    """Provider attributes with names of specialty and department carried on.

    The lookups are the two fixed-size reference tables, broadcast. ``carry``
    lists extra columns to keep.
    """
    spec = specialties.select("specialty_id", "specialty_name", "specialty_code")
    dept = departments.select("department_id", "department_name")
    start_col = as_column(start)
    return (
        rows.join(F.broadcast(spec), "specialty_id", "left")
        .join(F.broadcast(dept), "department_id", "left")
        .select(
            "provider_id", "first_name", "last_name", "credential",
            F.concat_ws(" ", "first_name", "last_name", "credential").alias("full_name"),
            "specialty_id", "specialty_name", "specialty_code",
            "department_id", "department_name",
            start_col.cast("date").alias("effective_start_date"),
            F.lit(None).cast("date").alias("effective_end_date"),
            F.lit(True).alias("is_current"),
            *carry,
        )
    )


def dim_provider(
    providers: DataFrame, specialties: DataFrame, departments: DataFrame, as_of="2023-01-01"
) -> DataFrame:
    """First version of every provider, with specialty and department names."""
    versions = provider_version(providers, specialties, departments, as_of)
    keyed = assign_surrogate_keys(versions, ["provider_id"], "provider_key")
    return keyed.select(*PROVIDER_DIM_COLUMNS)
