"""Ready-to-run jobs: each takes a session and the folder of source extracts
and returns the job's result as a DataFrame (nothing is collected).

These are the entry points a scheduler or ``python -m wardstar`` calls. Each
reads only the tables it needs, so Catalyst prunes every other file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstar.operators import dimensions as dim
from wardstar.operators import facts, readmission
from wardstar.plans import normalized, star
from wardstar.plans.warehouse import AS_OF, build_bridges, build_dimensions
from wardstar.sources.tables import read_sources

FACT_SOURCES = (
    "encounters", "patients", "providers", "specialties", "departments",
    "diagnoses", "procedures", "encounter_diagnoses", "encounter_procedures", "billing",
)


def _src(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return read_sources(spark, folder, names)


def _bridges(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Both bridges and the dimensions. Bridges need to know which encounters are
    loaded, not what the fact says about them, so no fact is built."""
    src = _src(spark, folder, *FACT_SOURCES)
    dims = build_dimensions(spark, src)
    loaded = facts.keyed_encounters(src["encounters"], dims)
    loaded = loaded.select("encounter_id", loaded["encounter_id"].alias("encounter_key"))
    return dims | build_bridges(src, loaded, dims)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder, *FACT_SOURCES)
    dims = build_dimensions(spark, src)
    return facts.fact_encounters(src, dims, AS_OF)


# Dimensions ---------------------------------------------------------------


def dim_specialty(spark: SparkSession, folder: str) -> DataFrame:
    return dim.dim_specialty(_src(spark, folder, "specialties")["specialties"])


def dim_department(spark: SparkSession, folder: str) -> DataFrame:
    return dim.dim_department(_src(spark, folder, "departments")["departments"])


def dim_encounter_type(spark: SparkSession, folder: str) -> DataFrame:
    return dim.dim_encounter_type(_src(spark, folder, "encounters")["encounters"])


def dim_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return dim.dim_diagnosis(_src(spark, folder, "diagnoses")["diagnoses"])


def dim_procedure(spark: SparkSession, folder: str) -> DataFrame:
    return dim.dim_procedure(_src(spark, folder, "procedures")["procedures"])


def dim_patient(spark: SparkSession, folder: str) -> DataFrame:
    return dim.dim_patient(_src(spark, folder, "patients")["patients"], AS_OF)


def dim_provider(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder, "providers", "specialties", "departments")
    return dim.dim_provider(s["providers"], s["specialties"], s["departments"], AS_OF)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension spanning the years of the encounters' admissions
    and discharges."""
    return dim.dim_date_for(_src(spark, folder, "encounters")["encounters"])


def patient_surrogate_keys(spark: SparkSession, folder: str, offset: int = 1000) -> DataFrame:
    """Dense patient keys above ``offset``, ranked by patient id."""
    from wardstar.functions.keys import assign_surrogate_keys

    patients = _src(spark, folder, "patients")["patients"]
    return assign_surrogate_keys(
        patients.select("patient_id"), ["patient_id"], "patient_key", offset=offset
    )


# Fact pieces --------------------------------------------------------------


def dimension_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder, "encounters", "patients", "providers", "specialties", "departments")
    return facts.dimension_key_lookup(
        s["encounters"], s["patients"], s["providers"], s["specialties"], s["departments"]
    )


def encounter_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return facts.encounter_attributes(_src(spark, folder, "encounters")["encounters"])


def encounter_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder, "encounters", "encounter_diagnoses", "encounter_procedures")
    return facts.encounter_code_counts(
        s["encounters"], s["encounter_diagnoses"], s["encounter_procedures"]
    )


def billing_rollup(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder, "encounters", "billing")
    return facts.billing_rollup(s["encounters"], s["billing"])


def previous_discharge(spark: SparkSession, folder: str) -> DataFrame:
    return readmission.previous_discharge(_src(spark, folder, "encounters")["encounters"])


def readmission_flag(spark: SparkSession, folder: str) -> DataFrame:
    return readmission.readmission_flag(_src(spark, folder, "encounters")["encounters"])


def fact_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return _fact(spark, folder)


def bridge_encounter_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return _bridges(spark, folder)["bridge_encounter_diagnoses"]


def bridge_encounter_procedures(spark: SparkSession, folder: str) -> DataFrame:
    return _bridges(spark, folder)["bridge_encounter_procedures"]


def readmission_episode_chains(spark: SparkSession, folder: str) -> DataFrame:
    return readmission.readmission_episodes(_src(spark, folder, "encounters")["encounters"])


def inpatient_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous inpatient periods per patient, and readmissions between them."""
    from wardstar.operators.periods import inpatient_periods as periods

    return periods(_src(spark, folder, "encounters")["encounters"])


# Business questions, normalized form --------------------------------------


def monthly_encounters_normalized(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder, "encounters", "providers", "specialties")
    return normalized.monthly_encounters_normalized(s["encounters"], s["providers"], s["specialties"])


def code_pairs_normalized(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder, "encounter_diagnoses", "diagnoses", "encounter_procedures", "procedures")
    return normalized.code_pairs_normalized(
        s["encounter_diagnoses"], s["diagnoses"], s["encounter_procedures"], s["procedures"]
    )


def readmissions_normalized(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder, "encounters", "providers", "specialties")
    return normalized.readmissions_normalized(s["encounters"], s["providers"], s["specialties"])


def revenue_normalized(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder, "billing", "encounters", "providers", "specialties")
    return normalized.revenue_normalized(
        s["billing"], s["encounters"], s["providers"], s["specialties"]
    )


# Business questions, star form --------------------------------------------


def monthly_encounters_star(spark: SparkSession, folder: str) -> DataFrame:
    return star.monthly_encounters_star(_fact(spark, folder))


def top_code_pairs_star(spark: SparkSession, folder: str) -> DataFrame:
    wh = _bridges(spark, folder)
    return star.top_code_pairs_star(
        wh["bridge_encounter_diagnoses"], wh["bridge_encounter_procedures"],
        wh["dim_diagnosis"], wh["dim_procedure"],
    )


def readmission_rate_star(spark: SparkSession, folder: str) -> DataFrame:
    return star.readmission_rate_star(_fact(spark, folder))


def revenue_star(spark: SparkSession, folder: str) -> DataFrame:
    return star.revenue_star(_fact(spark, folder))


# Data quality -------------------------------------------------------------


def source_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.operators.quality import source_constraint_audit as audit

    return audit(_src(spark, folder, *FACT_SOURCES))


def negative_amounts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Facts with a negative allowed total, after a load that logs each as a warning."""
    from wardstar.operators.quality import negative_amounts as check

    return check(warehouse_full_load(spark, folder, root))


def discharge_before_admission(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Facts discharged before admission, after a load that logs each as a warning."""
    from wardstar.operators.quality import discharge_before_admission as check

    return check(warehouse_full_load(spark, folder, root))


def missing_data_triage(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """What a load does with every source encounter, after one that logs the skipped
    ones as errors and the unbilled ones as warnings."""
    from wardstar.operators.quality import missing_data_triage as triage

    warehouse_full_load(spark, folder, root)
    return triage(_src(spark, folder, *FACT_SOURCES))


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows without a patient dimension row (empty on a sound load)."""
    from wardstar.operators.quality import orphan_facts as check

    src = _src(spark, folder, *FACT_SOURCES)
    dims = build_dimensions(spark, src)
    fact = facts.fact_encounters(src, dims, AS_OF)
    return check(fact, dims["dim_patient"], src["encounters"])


def error_log(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The error log of the warehouse at ``root`` after a full load of
    ``folder`` into it (a fresh warehouse when no root is given)."""
    from wardstar.session import scratch_path
    from wardstar.sources.publish import read_error_log

    target = root or scratch_path(spark, "warehouse")
    warehouse_full_load(spark, folder, target)
    return read_error_log(spark, target)


def star_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.operators.quality import star_reconciliation as reconcile

    src = _src(spark, folder, *FACT_SOURCES)
    dims = build_dimensions(spark, src)
    return reconcile(src["encounters"], src["billing"], facts.fact_encounters(src, dims, AS_OF))


def warehouse_full_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Full load of ``folder`` into the warehouse at ``root`` (a fresh folder
    under the session's checkpoint folder when not given); returns the
    published fact."""
    from wardstar.plans.loads import warehouse_full_load as load
    from wardstar.session import scratch_path

    target = root or scratch_path(spark, "warehouse")
    return load(spark, _src(spark, folder, *FACT_SOURCES), target)


# Incremental maintenance --------------------------------------------------


def changed_patients_since(spark: SparkSession, folder: str, since: str = "2024-01-01") -> DataFrame:
    """Patient change rows on or after ``since`` (copies kept)."""
    from wardstar.operators.incremental import changed_rows

    return changed_rows(_src(spark, folder, "patient_updates")["patient_updates"], since, ["updated_date"])


def changed_encounters_since(spark: SparkSession, folder: str, since: str = "2025-01-01") -> DataFrame:
    """Encounters changed or admitted on or after ``since``."""
    from wardstar.operators.incremental import changed_encounters

    return changed_encounters(_src(spark, folder, "encounters")["encounters"], since)


def _patient_versions(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.operators.incremental import scd2_patient as replay

    s = _src(spark, folder, "patients", "patient_updates")
    return replay(dim.dim_patient(s["patients"], AS_OF), s["patient_updates"])


def _provider_versions(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.operators.incremental import scd2_provider as replay

    s = _src(spark, folder, "providers", "provider_updates", "specialties", "departments")
    base = dim.dim_provider(s["providers"], s["specialties"], s["departments"], AS_OF)
    return replay(base, s["provider_updates"], s["specialties"], s["departments"])


def scd2_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the patient dimension after replaying the change feed."""
    return _patient_versions(spark, folder)


def scd2_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the provider dimension after replaying the change feed."""
    return _provider_versions(spark, folder)


def scd2_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Integrity problems of the replayed patient dimension (empty when sound)."""
    from wardstar.operators.quality import scd2_integrity_audit as audit

    return audit(_patient_versions(spark, folder))


def patient_type1_overwrite(spark: SparkSession, folder: str, age_at: str = "2025-07-01") -> DataFrame:
    """Overwrite mode for patients: latest values, one row per patient."""
    from wardstar.operators.incremental import patient_type1_overwrite as overwrite

    s = _src(spark, folder, "patients", "patient_updates")
    return overwrite(s["patients"], s["patient_updates"], dim.dim_patient(s["patients"], AS_OF), AS_OF, age_at)


def encounter_type_seed(spark: SparkSession, folder: str) -> DataFrame:
    """The encounter-type dimension with the five standard types and categories."""
    from wardstar.operators.incremental import encounter_type_seed as seed

    return seed(dim.dim_encounter_type(_src(spark, folder, "encounters")["encounters"]))


def provider_as_of_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Provider version and specialty valid at each encounter's admission."""
    from wardstar.operators.incremental import provider_as_of_lookup as lookup

    enc = _src(spark, folder, "encounters")["encounters"]
    return lookup(enc, _provider_versions(spark, folder)).select(
        "encounter_id", "provider_id", "specialty_id", "effective_start_date"
    )


def reference_dimension_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Weekly overwrite refresh of the five reference dimensions.

    With ``root``, the published warehouse's dimensions are refreshed from
    the sources; without it, dimensions freshly built from the sources are
    (so nothing changes). Returns per dimension the rows after the refresh
    and how many were inserted, updated or left unchanged.
    """
    from wardstar.plans.refresh import (
        REFERENCE_DIMENSIONS,
        reference_refresh_summary,
        refresh_reference_dimensions,
    )
    from wardstar.sources import publish

    s = _src(spark, folder, "specialties", "departments", "diagnoses", "procedures", "encounters")
    if root:
        current = {n: publish.read_published(spark, root, n) for n in REFERENCE_DIMENSIONS}
    else:
        current = {
            "dim_specialty": dim.dim_specialty(s["specialties"]),
            "dim_department": dim.dim_department(s["departments"]),
            "dim_diagnosis": dim.dim_diagnosis(s["diagnoses"]),
            "dim_procedure": dim.dim_procedure(s["procedures"]),
            "dim_encounter_type": dim.dim_encounter_type(s["encounters"]),
        }
    refreshed = refresh_reference_dimensions(current, s)
    return reference_refresh_summary(current, refreshed)


def scd2_end_of_life(spark: SparkSession, folder: str) -> DataFrame:
    """Every patient and provider version after replaying changes and
    retirements. Both dimensions are written in full to a new folder under the
    checkpoint folder; returned are the validity dates of their versions."""
    from pyspark.sql import functions as F

    from wardstar.operators.lifecycle import patient_lifecycle, provider_lifecycle
    from wardstar.session import scratch_path

    s = _src(spark, folder, "patients", "patient_updates", "patient_retirements", "providers",
             "provider_updates", "provider_retirements", "specialties", "departments")
    versions = {
        "patient": patient_lifecycle(
            dim.dim_patient(s["patients"], AS_OF), s["patient_updates"], s["patient_retirements"]),
        "provider": provider_lifecycle(
            dim.dim_provider(s["providers"], s["specialties"], s["departments"], AS_OF),
            s["provider_updates"], s["provider_retirements"], s["specialties"], s["departments"]),
    }
    root = scratch_path(spark, "lifecycle")
    spans = []
    for entity, df in versions.items():
        df.write.parquet(f"{root}/dim_{entity}")
        spans.append(spark.read.parquet(f"{root}/dim_{entity}").select(
            F.lit(entity).alias("entity"), F.col(f"{entity}_id").alias("entity_id"),
            "effective_start_date", "effective_end_date", "is_current"))
    return spans[0].unionByName(spans[1])


def claim_feed_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Billing totals of every fact row after the claim feed of ``folder`` was
    applied to the warehouse at ``root`` (loaded afresh when not given)."""
    from wardstar.plans.refresh import claim_feed_refresh as refresh
    from wardstar.session import scratch_path

    target = root or scratch_path(spark, "warehouse")
    if root is None:
        warehouse_full_load(spark, folder, target)
    s = _src(spark, folder, "billing", "claim_updates")
    return refresh(spark, s["billing"], s["claim_updates"], target).select(
        "encounter_id", "total_claim_amount", "total_allowed_amount", "billing_count", "last_updated")


def skipped_encounter_recovery(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Retry the encounters that the warehouse at ``root`` lacks (loaded afresh when
    not given), after its patients and providers were brought up to date."""
    from wardstar.plans.recovery import recover_skipped
    from wardstar.session import scratch_path

    target = root or scratch_path(spark, "warehouse")
    if root is None:
        warehouse_full_load(spark, folder, target)
    return recover_skipped(spark, _src(spark, folder, *FACT_SOURCES, "patient_updates", "provider_updates"), target)


def research_extract(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """The encounter fact without identities. Extracts made with one ``secret`` share
    their person codes; without one, a random secret is used and forgotten."""
    import secrets

    from wardstar.plans.research import research_extract as extract

    src = _src(spark, folder, *FACT_SOURCES)
    dims = build_dimensions(spark, src)
    key = secrets.token_bytes(32) if secret is None else secret.encode()
    return extract(facts.fact_encounters(src, dims, AS_OF), dims["dim_patient"], key)


# Reports --------------------------------------------------------------------


def merged_patient_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Readmissions per person, following merged patient records."""
    from wardstar.operators.lifecycle import merged_patient_readmissions as report

    s = _src(spark, folder, "encounters", "patient_retirements")
    return report(s["encounters"], s["patient_retirements"])


def provider_version_census(spark: SparkSession, folder: str) -> DataFrame:
    """Daily census per department, split by provider version at admission."""
    from wardstar.plans.reports import provider_version_census as report

    return report(_src(spark, folder, "encounters")["encounters"], _provider_versions(spark, folder))


def readmission_episode_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed amounts of first stays and of the readmissions after them."""
    from wardstar.plans.reports import readmission_episode_cost as report

    s = _src(spark, folder, "encounters", "billing")
    return report(s["encounters"], s["billing"], _provider_versions(spark, folder))


def readmission_rate_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.plans.reports import readmission_rate_by_age_group as report

    src = _src(spark, folder, *FACT_SOURCES)
    dims = build_dimensions(spark, src)
    return report(facts.fact_encounters(src, dims, AS_OF), dims["dim_patient"])


def readmission_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.plans.reports import readmission_rate_by_month as report

    return report(_src(spark, folder, "encounters")["encounters"])


def length_of_stay_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.plans.reports import length_of_stay_by_specialty as report

    return report(_fact(spark, folder))


def provider_monthly_workload(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.plans.reports import provider_monthly_workload as report

    return report(_src(spark, folder, "encounters")["encounters"], _provider_versions(spark, folder))


def daily_inpatient_census(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.plans.reports import daily_inpatient_census as report

    s = _src(spark, folder, "encounters", "departments")
    return report(s["encounters"], s["departments"])


def revenue_by_department_month(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.plans.reports import revenue_by_department_month as report

    s = _src(spark, folder, "billing", "encounters")
    return report(s["billing"], s["encounters"])


def diagnosis_prevalence_by_month(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.plans.reports import diagnosis_prevalence_by_month as report

    s = _src(spark, folder, "encounters", "encounter_diagnoses", "diagnoses")
    return report(s["encounters"], s["encounter_diagnoses"], s["diagnoses"])


def top_diagnoses_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.plans.reports import top_diagnoses_by_specialty as report

    s = _src(spark, folder, "encounters", "providers", "specialties", "encounter_diagnoses", "diagnoses")
    return report(s["encounters"], s["providers"], s["specialties"], s["encounter_diagnoses"], s["diagnoses"])


def patient_utilization_summary(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.plans.reports import patient_utilization_summary as report

    s = _src(spark, folder, "encounters", "billing")
    return report(s["encounters"], s["billing"])


def patient_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.operators.matching import patient_duplicate_clusters as clusters

    return clusters(_src(spark, folder, "patients")["patients"])


# Approximate aggregates -------------------------------------------------------


def approx_unique_patients_monthly(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.plans.approximate import approx_unique_patients_monthly as report

    s = _src(spark, folder, "encounters", "providers", "specialties")
    return report(s["encounters"], s["providers"], s["specialties"])


def approx_top_code_pairs(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.plans.approximate import approx_top_code_pairs as report

    s = _src(spark, folder, "encounter_diagnoses", "diagnoses", "encounter_procedures", "procedures")
    return report(s["encounter_diagnoses"], s["diagnoses"], s["encounter_procedures"], s["procedures"])


def approx_length_of_stay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.plans.approximate import approx_length_of_stay_quantiles as report

    return report(_fact(spark, folder))


def approx_claim_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from wardstar.plans.approximate import approx_claim_lag_quantiles as report

    s = _src(spark, folder, "billing", "encounters")
    return report(s["billing"], s["encounters"])


# Models ---------------------------------------------------------------------


def readmission_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission risk at admission for every completed stay."""
    from wardstar.plans.models import readmission_risk_model as model

    src = _src(spark, folder, "encounters", "patients", "providers", "specialties", "billing")
    return model(src)


def encounter_volume_forecast(spark: SparkSession, folder: str, horizon: int = 6) -> DataFrame:
    """Monthly encounter forecasts per specialty for the months after the data."""
    from wardstar.plans.models import encounter_volume_forecast as forecast

    s = _src(spark, folder, "encounters", "providers", "specialties")
    return forecast(s["encounters"], s["providers"], s["specialties"], horizon)


def claim_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per claim month and normalized status, with amounts and shares."""
    from wardstar.plans.reports import claim_status_by_month as report

    return report(_src(spark, folder, "billing")["billing"])


def time_to_readmission(spark: SparkSession, folder: str) -> DataFrame:
    """Per specialty and day after discharge, the share of stays not yet readmitted."""
    from wardstar.plans.follow_up import time_to_readmission as report

    return report(**_src(spark, folder, "encounters", "patients", "providers", "specialties", "departments"))


def patient_retention_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Patients per quarter and how many return, from stored monthly summaries."""
    from wardstar.plans.follow_up import monthly_patient_sketches
    from wardstar.plans.follow_up import patient_retention_by_quarter as report
    from wardstar.session import scratch_path

    path = scratch_path(spark, "monthly-patients")
    monthly_patient_sketches(_src(spark, folder, "encounters")["encounters"]).write.parquet(path)
    return report(spark.read.parquet(path))


def outstanding_claims_estimate(spark: SparkSession, folder: str, known_before: str = "2025-07-01") -> DataFrame:
    """Per admission month, allowed amounts known so far and expected in the end."""
    from wardstar.plans.follow_up import outstanding_claims_estimate as report

    s = _src(spark, folder, "encounters", "billing")
    return report(s["encounters"], s["billing"], known_before)
