"""Declared schemas of the source extracts and the constraint rules on them.

Money is ``decimal(12,2)`` and is never summed as a double. Admission and
discharge times are zone-less timestamps (``timestamp_ntz``), so no session
time zone can move an encounter into another day.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_TOTAL = T.DecimalType(22, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, I, S, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampNTZType()

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "specialties": _schema(("specialty_id", L), ("specialty_name", S), ("specialty_code", S)),
    "departments": _schema(
        ("department_id", L), ("department_name", S), ("floor", I), ("capacity", I)
    ),
    "diagnoses": _schema(("diagnosis_id", L), ("icd10_code", S), ("icd10_description", S)),
    "procedures": _schema(("procedure_id", L), ("cpt_code", S), ("cpt_description", S)),
    "patients": _schema(
        ("patient_id", L), ("first_name", S), ("last_name", S), ("date_of_birth", D),
        ("gender", S), ("mrn", S), ("updated_date", D),
    ),
    "patient_updates": _schema(
        ("change_id", L), ("patient_id", L), ("first_name", S), ("last_name", S),
        ("date_of_birth", D), ("gender", S), ("mrn", S), ("updated_date", D),
    ),
    "providers": _schema(
        ("provider_id", L), ("first_name", S), ("last_name", S), ("credential", S),
        ("specialty_id", L), ("department_id", L), ("updated_date", D),
    ),
    "provider_updates": _schema(
        ("change_id", L), ("provider_id", L), ("first_name", S), ("last_name", S),
        ("credential", S), ("specialty_id", L), ("department_id", L), ("updated_date", D),
    ),
    "encounters": _schema(
        ("encounter_id", L), ("patient_id", L), ("provider_id", L), ("encounter_type", S),
        ("encounter_date", TS), ("discharge_date", TS), ("department_id", L),
        ("updated_date", D),
    ),
    "encounter_diagnoses": _schema(
        ("encounter_diagnosis_id", L), ("encounter_id", L), ("diagnosis_id", L),
        ("diagnosis_sequence", I),
    ),
    "encounter_procedures": _schema(
        ("encounter_procedure_id", L), ("encounter_id", L), ("procedure_id", L),
        ("procedure_date", D),
    ),
    "billing": _schema(
        ("billing_id", L), ("encounter_id", L), ("claim_amount", MONEY),
        ("allowed_amount", MONEY), ("claim_date", D), ("claim_status", S),
    ),
}

# Feeds that change what was loaded before: ends of life of patients (with the
# patient a record was merged into) and providers, and corrected or voided claims.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "patient_retirements": _schema(
        ("change_id", L), ("patient_id", L), ("retired_date", D), ("merged_into", L)
    ),
    "provider_retirements": _schema(("change_id", L), ("provider_id", L), ("retired_date", D)),
    "claim_updates": T.StructType(
        [T.StructField("change_id", L, True), *SOURCE_SCHEMAS["billing"].fields,
         T.StructField("is_void", T.BooleanType(), True), T.StructField("updated_date", D, True)]
    ),
}

# The ten tables of the normalized schema (the two change feeds come on top).
NORMALIZED_TABLES = (
    "patients", "specialties", "departments", "providers", "encounters",
    "diagnoses", "encounter_diagnoses", "procedures", "encounter_procedures", "billing",
)

# Tables whose size is fixed by the code systems and the hospital layout; they
# never grow with the encounter volume, so broadcasting them is always safe.
FIXED_SIZE_TABLES = ("specialties", "departments", "diagnoses", "procedures")

# Primary key of each normalized table (its first column).
PRIMARY_KEYS = {name: SOURCE_SCHEMAS[name].fieldNames()[0] for name in NORMALIZED_TABLES}

# Declared maximum lengths of the text columns, in characters.
LENGTH_LIMITS: list[tuple[str, str, int]] = [
    ("patients", "first_name", 100),
    ("patients", "last_name", 100),
    ("patients", "gender", 1),
    ("patients", "mrn", 20),
    ("specialties", "specialty_name", 100),
    ("specialties", "specialty_code", 10),
    ("departments", "department_name", 100),
    ("providers", "first_name", 100),
    ("providers", "last_name", 100),
    ("providers", "credential", 20),
    ("encounters", "encounter_type", 50),
    ("diagnoses", "icd10_code", 10),
    ("diagnoses", "icd10_description", 200),
    ("procedures", "cpt_code", 10),
    ("procedures", "cpt_description", 200),
    ("billing", "claim_status", 50),
]

# Unique constraints besides the primary keys.
UNIQUE_COLUMNS: list[tuple[str, str]] = [("patients", "mrn")]

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("providers", "specialty_id", "specialties", "specialty_id"),
    ("providers", "department_id", "departments", "department_id"),
    ("encounters", "patient_id", "patients", "patient_id"),
    ("encounters", "provider_id", "providers", "provider_id"),
    ("encounters", "department_id", "departments", "department_id"),
    ("encounter_diagnoses", "encounter_id", "encounters", "encounter_id"),
    ("encounter_diagnoses", "diagnosis_id", "diagnoses", "diagnosis_id"),
    ("encounter_procedures", "encounter_id", "encounters", "encounter_id"),
    ("encounter_procedures", "procedure_id", "procedures", "procedure_id"),
    ("billing", "encounter_id", "encounters", "encounter_id"),
]

# Columns of the encounter fact, in published order.
FACT_COLUMNS = [
    "encounter_key", "encounter_id", "encounter_date_key", "discharge_date_key",
    "patient_key", "provider_key", "specialty_key", "department_key", "encounter_type_key",
    "encounter_date", "discharge_date", "length_of_stay_days", "specialty_name",
    "encounter_type_name", "encounter_year", "encounter_month", "encounter_month_name",
    "diagnosis_count", "procedure_count", "total_claim_amount", "total_allowed_amount",
    "billing_count", "is_inpatient", "previous_discharge_date", "is_readmission",
    "days_since_last_discharge", "load_date", "last_updated",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField(name, dtype, True)
        for name, dtype in [
            ("encounter_key", L), ("encounter_id", L), ("encounter_date_key", I),
            ("discharge_date_key", I), ("patient_key", L), ("provider_key", L),
            ("specialty_key", L), ("department_key", L), ("encounter_type_key", L),
            ("encounter_date", TS), ("discharge_date", TS), ("length_of_stay_days", I),
            ("specialty_name", S), ("encounter_type_name", S), ("encounter_year", I),
            ("encounter_month", I), ("encounter_month_name", S), ("diagnosis_count", L),
            ("procedure_count", L), ("total_claim_amount", MONEY), ("total_allowed_amount", MONEY),
            ("billing_count", L), ("is_inpatient", T.BooleanType()),
            ("previous_discharge_date", TS), ("is_readmission", T.BooleanType()),
            ("days_since_last_discharge", I), ("load_date", D), ("last_updated", TS),
        ]
    ]
)

PATIENT_DIM_COLUMNS = [
    "patient_key", "patient_id", "first_name", "last_name", "gender", "date_of_birth",
    "age", "age_group", "mrn", "effective_start_date", "effective_end_date", "is_current",
]

PROVIDER_DIM_COLUMNS = [
    "provider_key", "provider_id", "first_name", "last_name", "credential", "full_name",
    "specialty_id", "specialty_name", "specialty_code", "department_id", "department_name",
    "effective_start_date", "effective_end_date", "is_current",
]

PATIENT_DIM_SCHEMA = _schema(
    ("patient_key", L), ("patient_id", L), ("first_name", S), ("last_name", S), ("gender", S),
    ("date_of_birth", D), ("age", I), ("age_group", S), ("mrn", S), ("effective_start_date", D),
    ("effective_end_date", D), ("is_current", T.BooleanType()),
)

# Severities of the error log; a CRITICAL finding keeps a load from being published.
CRITICAL, ERROR, WARNING = "CRITICAL", "ERROR", "WARNING"

ERROR_LOG_SCHEMA = _schema(
    ("error_id", L), ("etl_job_name", S), ("error_timestamp", TS), ("source_table", S),
    ("source_record_id", L), ("error_message", S), ("error_severity", S),
)
