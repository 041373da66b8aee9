"""Full load: build, check and publish the whole star schema.

Order of work:

1. the eight dimensions are written into a fresh run folder;
2. the fact is built from the *written* dimensions (their keys are read back,
   so the plan does not recompute them) and stored by admission year and month;
3. the findings are logged under the run; an orphan patient key fails the load
   here, before any bridge is built;
4. the bridges are built from the written fact;
5. the run is published, which also makes its findings readable.

A stopped load leaves nothing readable. Running it again writes a new run
folder with the same rows and publishes it in place of the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators import quality
from wardstar.operators.facts import bridge_diagnoses, bridge_procedures, fact_encounters
from wardstar.plans.warehouse import (
    AS_OF,
    CALENDAR_END,
    CALENDAR_START,
    DIMENSION_TABLES,
    build_dimensions,
)
from wardstar.schemas import FACT_COLUMNS, NORMALIZED_TABLES
from wardstar.session import stored
from wardstar.sources import publish
from wardstar.sources.csv_ingest import stage_extracts

FULL_LOAD_JOB = "warehouse_full_load"


class LoadFailed(RuntimeError):
    """Raised when a load's blocking check fails; nothing was published."""


def check_and_log(
    spark: SparkSession,
    root: str,
    run_id: str,
    encounters: DataFrame,
    fact: DataFrame,
    dim_patient: DataFrame,
    job_name: str,
    malformed: DataFrame | None = None,
    touched: DataFrame | None = None,
) -> None:
    """Log the findings on a written fact under its run.

    ``touched`` (distinct ``encounter_id``) limits them to the encounters a
    refresh worked on. Raises :class:`LoadFailed` when any fact row's patient key
    has no patient dimension row; such rows are always logged.
    """
    whole_fact = fact
    if touched is not None:
        orphans = fact.join(dim_patient.select("patient_key"), "patient_key", "left_anti")
        touched = stored(touched.union(orphans.select("encounter_id")).distinct())
        encounters, fact = (df.join(touched, "encounter_id", "left_semi") for df in (encounters, fact))
    # Stored, as numbering the findings takes several passes over them.
    found = stored(quality.findings(encounters, fact, dim_patient, malformed))
    rows = quality.error_log_rows(
        found, job_name, F.lit(publish.run_timestamp(run_id)), publish.last_error_id(spark, root),
    )
    publish.append_error_log(rows, root, run_id)
    require_patients(whole_fact, dim_patient, run_id)


def require_patients(fact: DataFrame, dim_patient: DataFrame, run_id: str) -> None:
    """Raise :class:`LoadFailed` when a fact row refers to an unknown patient key."""
    if not fact.join(dim_patient.select("patient_key"), "patient_key", "left_anti").isEmpty():
        raise LoadFailed(f"run {run_id}: fact rows reference unknown patient keys; not published")


def load_fact(
    spark: SparkSession,
    src: dict[str, DataFrame],
    root: str,
    run_id: str,
    as_of=AS_OF,
    calendar_start=CALENDAR_START,
    calendar_end=CALENDAR_END,
    job_name: str = FULL_LOAD_JOB,
    malformed: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """First half of a full load: write the dimensions and the fact, check
    them and log the findings. Returns the tables as read back from storage."""
    built = build_dimensions(spark, src, as_of, calendar_start, calendar_end)
    for name in DIMENSION_TABLES:
        publish.write_table(built[name], root, run_id, name)
    wh = {name: publish.read_run_table(spark, root, run_id, name) for name in DIMENSION_TABLES}
    publish.write_table(fact_encounters(src, wh, as_of), root, run_id, "fact_encounters")
    wh["fact_encounters"] = publish.read_run_table(spark, root, run_id, "fact_encounters", FACT_COLUMNS)
    check_and_log(spark, root, run_id, src["encounters"], wh["fact_encounters"], wh["dim_patient"],
                  job_name, malformed)
    return wh


def load_bridges(src: dict[str, DataFrame], wh: dict[str, DataFrame], root: str, run_id: str) -> None:
    """Second half of a full load: the bridges of the written fact."""
    fact = wh["fact_encounters"]
    publish.write_table(
        bridge_diagnoses(src["encounter_diagnoses"], fact, wh["dim_diagnosis"]),
        root, run_id, "bridge_encounter_diagnoses",
    )
    publish.write_table(
        bridge_procedures(src["encounter_procedures"], fact, wh["dim_procedure"]),
        root, run_id, "bridge_encounter_procedures",
    )


def warehouse_full_load(
    spark: SparkSession,
    src: dict[str, DataFrame],
    root: str,
    as_of=AS_OF,
    calendar_start=CALENDAR_START,
    calendar_end=CALENDAR_END,
    job_name: str = FULL_LOAD_JOB,
    malformed: DataFrame | None = None,
) -> DataFrame:
    """Build, check and publish the star schema; return the published fact.

    ``malformed`` are extract lines set aside while reading ``src``; they are
    logged with the load's own findings. Raises :class:`LoadFailed` when the
    orphan check fails; the run is then not published.
    """
    run_id = publish.new_run_id()
    wh = load_fact(spark, src, root, run_id, as_of, calendar_start, calendar_end, job_name, malformed)
    load_bridges(src, wh, root, run_id)
    publish.mark_published(spark, root, run_id)
    return wh["fact_encounters"]


def load_from_extracts(spark: SparkSession, extracts: str, root: str, as_of=AS_OF) -> DataFrame:
    """Full load of the CSV extracts under ``extracts`` (one folder per source
    table) into the warehouse at ``root``; return the published fact."""
    src, malformed = stage_extracts(spark, extracts, root, NORMALIZED_TABLES)
    return warehouse_full_load(spark, src, root, as_of, malformed=malformed)
