"""Second chance for the encounters that a load skipped.

An encounter is skipped when its patient, provider or another reference is
unknown. The change feeds often bring the missing patient or provider later.
``recover_skipped`` applies the feeds to both versioned dimensions, loads the skipped
encounters that now resolve, and says what the others still lack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators import incremental as inc
from wardstar.operators.facts import assemble_fact, diagnosis_links, procedure_links
from wardstar.plans.loads import check_and_log
from wardstar.plans.refresh import CLAIMS_TABLE, read_state, stored_claims, write_state
from wardstar.plans.warehouse import WAREHOUSE_TABLES
from wardstar.schemas import FACT_COLUMNS
from wardstar.session import stored
from wardstar.sources import publish

RECOVERY_JOB = "skipped_encounter_recovery"


def missing_references(
    skipped: DataFrame, patients_dim: DataFrame, provider_versions: DataFrame, specialties: DataFrame, departments: DataFrame
) -> DataFrame:
    """One row per skipped encounter: ``missing`` names the first thing it lacks, in the
    order date, type, patient, provider, specialty, department; null if nothing.

    The provider counts as it was at admission, and so does its specialty, which
    ``specialty_id`` gives for encounters that lack nothing.
    """

    def known(table: DataFrame, key: str) -> DataFrame:
        return table.where(F.col(key).isNotNull()).select(key, F.lit(True).alias(f"has_{key}")).distinct()

    at_admission = inc.provider_as_of_lookup(skipped, provider_versions).select(
        "encounter_id", "specialty_id", F.lit(True).alias("has_provider")
    )
    found = (
        skipped.select("encounter_id", "encounter_date", "encounter_type", "patient_id", "department_id")
        .join(at_admission, "encounter_id", "left")
        .join(known(patients_dim, "patient_id"), "patient_id", "left")
        .join(known(specialties, "specialty_id"), "specialty_id", "left")
        .join(known(departments, "department_id"), "department_id", "left")
    )
    missing = F.lit(None).cast("string")
    for name, column in (
        ("department", "has_department_id"), ("specialty", "has_specialty_id"), ("provider", "has_provider"),
        ("patient", "has_patient_id"), ("encounter_type", "encounter_type"), ("encounter_date", "encounter_date"),
    ):
        missing = F.when(F.col(column).isNull(), F.lit(name)).otherwise(missing)
    return found.withColumn("missing", missing).select(
        "encounter_id",
        F.col("missing").isNull().alias("loaded"),
        "missing",
        F.when(F.col("missing").isNull(), F.col("specialty_id")).alias("specialty_id"),
    )


def recover_skipped(spark: SparkSession, src: dict[str, DataFrame], root: str, run_date=None) -> DataFrame:
    """Load what can be loaded by now of the encounters missing in the warehouse under
    ``root``; returns :func:`missing_references` of all of them.

    Facts loaded earlier stay as they are, and only the months that gain rows are
    written. The log gets the findings on recovered encounters; the others are in it
    since the load that skipped them. ``run_date`` (default: today) is the new rows' load date.
    """
    prior_run = publish.require_run(spark, root)
    prior = {n: publish.read_table(spark, root, prior_run, n) for n in WAREHOUSE_TABLES}
    patient_mark, provider_mark, refreshed_on = read_state(spark, root, prior_run)
    run_id = publish.new_run_id()
    run_ts = F.lit(publish.run_timestamp(run_id)).cast("timestamp_ntz")

    def unseen(feed: str, mark: int | None) -> DataFrame:
        return src[feed] if mark is None else src[feed].where(F.col("change_id") > mark)

    versions = {
        "dim_patient": inc.scd2_patient(prior["dim_patient"], unseen("patient_updates", patient_mark)),
        "dim_provider": inc.scd2_provider(
            prior["dim_provider"], unseen("provider_updates", provider_mark), src["specialties"], src["departments"]),
    }
    for name, table in versions.items():
        publish.write_table(table, root, run_id, name)
    dims = prior | {name: publish.read_run_table(spark, root, run_id, name) for name in versions}
    write_state(spark, src, root, run_id, patient_mark, provider_mark, refreshed_on)

    encounters = src["encounters"]
    skipped = stored(encounters.join(prior["fact_encounters"].select("encounter_id"), "encounter_id", "left_anti"))
    outcome = stored(
        missing_references(skipped, dims["dim_patient"], dims["dim_provider"], src["specialties"], src["departments"]))
    ids = outcome.where("loaded").select("encounter_id")
    retried = skipped.join(ids, "encounter_id", "left_semi")
    diagnoses, procedures, claims = (
        table.join(ids, "encounter_id", "left_semi") for table in (
            src["encounter_diagnoses"], src["encounter_procedures"],
            stored_claims(spark, root, prior_run, src["billing"]).where(~F.col("is_void")))
    )
    added = stored(
        assemble_fact(
            inc.keyed_delta(retried, dims["dim_patient"], dims["dim_provider"], dims),
            encounters.join(retried.select("patient_id"), "patient_id", "left_semi"),
            diagnoses, procedures, claims, F.current_date() if run_date is None else run_date,
        ).withColumn("last_updated", run_ts)
    )
    reused = publish.write_changed_partitions(spark, root, run_id, prior_run, "fact_encounters", added, "encounter_id")
    for name, rows, key in (
        ("bridge_encounter_diagnoses", diagnosis_links(diagnoses, added, dims["dim_diagnosis"]), "bridge_diagnosis_key"),
        ("bridge_encounter_procedures", procedure_links(procedures, added, dims["dim_procedure"]), "bridge_procedure_key"),
    ):
        publish.write_table(inc.bridge_refresh(prior[name], rows, ids, key), root, run_id, name)

    fact = publish.read_table(spark, root, publish.Run(run_id, reused), "fact_encounters", FACT_COLUMNS)
    check_and_log(spark, root, run_id, encounters, fact, dims["dim_patient"], RECOVERY_JOB, touched=ids)
    rewritten = {"fact_encounters", "bridge_encounter_diagnoses", "bridge_encounter_procedures", *versions}
    kept = prior_run.kept([*(t for t in WAREHOUSE_TABLES if t not in rewritten), CLAIMS_TABLE])
    publish.mark_published(spark, root, run_id, reused | kept)
    return outcome
