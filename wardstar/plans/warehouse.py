"""Building the star schema from the source tables.

:func:`build_dimensions` and :func:`build_star` declare the eleven warehouse
tables lazily; nothing runs until a table is written or queried. The full
load job (``plans.loads``) writes them in order, dimensions first, and reads
the written fact back for the bridges, so the fact's plan is not repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstar.operators import dimensions as dim
from wardstar.operators.facts import bridge_diagnoses, bridge_procedures, fact_encounters

AS_OF = "2023-01-01"
CALENDAR_START = "2018-01-01"
CALENDAR_END = "2027-12-31"

DIMENSION_TABLES = (
    "dim_date", "dim_patient", "dim_provider", "dim_specialty", "dim_department",
    "dim_encounter_type", "dim_diagnosis", "dim_procedure",
)
WAREHOUSE_TABLES = DIMENSION_TABLES + (
    "fact_encounters", "bridge_encounter_diagnoses", "bridge_encounter_procedures",
)


def build_dimensions(
    spark: SparkSession,
    src: dict[str, DataFrame],
    as_of=AS_OF,
    calendar_start=CALENDAR_START,
    calendar_end=CALENDAR_END,
) -> dict[str, DataFrame]:
    """The eight dimensions of a full load."""
    return {
        "dim_date": dim.dim_date(spark, calendar_start, calendar_end),
        "dim_patient": dim.dim_patient(src["patients"], as_of),
        "dim_provider": dim.dim_provider(
            src["providers"], src["specialties"], src["departments"], as_of
        ),
        "dim_specialty": dim.dim_specialty(src["specialties"]),
        "dim_department": dim.dim_department(src["departments"]),
        "dim_encounter_type": dim.dim_encounter_type(src["encounters"]),
        "dim_diagnosis": dim.dim_diagnosis(src["diagnoses"]),
        "dim_procedure": dim.dim_procedure(src["procedures"]),
    }


def build_fact(src: dict[str, DataFrame], dims: dict[str, DataFrame], load_date=AS_OF) -> DataFrame:
    return fact_encounters(src, dims, load_date)


def build_bridges(
    src: dict[str, DataFrame], fact: DataFrame, dims: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    return {
        "bridge_encounter_diagnoses": bridge_diagnoses(
            src["encounter_diagnoses"], fact, dims["dim_diagnosis"]
        ),
        "bridge_encounter_procedures": bridge_procedures(
            src["encounter_procedures"], fact, dims["dim_procedure"]
        ),
    }


def build_star(
    spark: SparkSession,
    src: dict[str, DataFrame],
    as_of=AS_OF,
    calendar_start=CALENDAR_START,
    calendar_end=CALENDAR_END,
) -> dict[str, DataFrame]:
    """All eleven warehouse tables, declared lazily."""
    dims = build_dimensions(spark, src, as_of, calendar_start, calendar_end)
    fact = build_fact(src, dims, as_of)
    return {**dims, "fact_encounters": fact, **build_bridges(src, fact, dims)}
