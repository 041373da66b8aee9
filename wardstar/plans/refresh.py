"""Scheduled refreshes of a published warehouse.

``warehouse_daily_refresh`` brings the published warehouse up to date with
the sources in one run, in this order: late billing, dimension versions and
reference dimensions, fact upserts, bridge replacement, checks, publish. The
run writes into a new run folder and publishes only after the orphan check
passes, so a stop at any point leaves the previous warehouse in place and a
rerun starts from it again. Of the fact, only the months with changed rows are
written; the others stay in the runs that hold them.

Change feeds are applied above a watermark: the largest change id already
applied is stored with each run (``_state``), so rerunning a refresh, or
running it twice, never applies a change twice.

``claim_feed_refresh`` applies corrected and voided claims. The claims that
result are stored with the warehouse (``claims``) and take precedence over the
source's in every later refresh. ``backfill_months`` bills chosen months anew and
leaves all others as they are. ``catch_up`` makes up for refreshes that were missed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstar.operators import incremental as inc
from wardstar.operators.facts import diagnosis_links, procedure_links
from wardstar.plans.loads import check_and_log, require_patients
from wardstar.plans.warehouse import DIMENSION_TABLES, WAREHOUSE_TABLES
from wardstar.schemas import FACT_COLUMNS, SOURCE_SCHEMAS
from wardstar.session import stored
from wardstar.sources import publish
from wardstar.sources.tables import read_if_present

REFERENCE_DIMENSIONS = ("dim_specialty", "dim_department", "dim_diagnosis", "dim_procedure", "dim_encounter_type")
DAILY_REFRESH_JOB = "warehouse_daily_refresh"
STATE_TABLE = "_state"
CLAIMS_TABLE = "claims"
# What a refresh can change of a fact row; all other columns stay as first loaded.
REFRESHED_COLUMNS = (
    "discharge_date", "discharge_date_key", "length_of_stay_days", "diagnosis_count", "procedure_count",
    *inc.BILLING_MEASURES, "previous_discharge_date", "days_since_last_discharge", "is_readmission",
)
_BEFORE = "__before"
_CLAIMS_SCHEMA = T.StructType([*SOURCE_SCHEMAS["billing"].fields, T.StructField("is_void", T.BooleanType(), True)])
_STATE_SCHEMA = T.StructType(
    [
        T.StructField("patient_change_id", T.LongType(), True),
        T.StructField("provider_change_id", T.LongType(), True),
        T.StructField("refreshed_on", T.DateType(), True),
    ]
)


# Reference dimensions -----------------------------------------------------------


def refresh_reference_dimensions(current: dict[str, DataFrame], src: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Overwrite-style (Type 1) refresh of the five reference dimensions from
    their source tables; keys of existing rows are kept."""
    codes_dx = src["diagnoses"].where(F.col("icd10_code").isNotNull())
    codes_px = src["procedures"].where(F.col("cpt_code").isNotNull())
    return {
        "dim_specialty": inc.scd1_upsert(
            current["dim_specialty"], src["specialties"], "specialty_id", "specialty_key",
            ["specialty_name", "specialty_code"], buckets=1),
        "dim_department": inc.scd1_upsert(
            current["dim_department"], src["departments"], "department_id", "department_key",
            ["department_name", "floor", "capacity"], buckets=1),
        "dim_diagnosis": inc.scd1_upsert(
            current["dim_diagnosis"], codes_dx, "diagnosis_id", "diagnosis_key",
            ["icd10_description"], ["icd10_code", "icd10_description"], buckets=1),
        "dim_procedure": inc.scd1_upsert(
            current["dim_procedure"], codes_px, "procedure_id", "procedure_key",
            ["cpt_description"], ["cpt_code", "cpt_description"], buckets=1),
        "dim_encounter_type": inc.add_encounter_types(current["dim_encounter_type"], src["encounters"]),
    }


def reference_refresh_summary(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: rows after the refresh, and rows inserted, updated or
    unchanged compared with before (matched on the surrogate key)."""
    parts = []
    for name, new in after.items():
        key = [c for c in new.columns if c.endswith("_key")][0]
        old = before[name]
        cols = [c for c in old.columns if c != key]
        o = old.select(key, F.struct(*cols).alias("__old"))
        n = new.select(key, F.struct(*[F.col(c) for c in cols]).alias("__new"))
        cmp = n.join(o, key, "left")
        parts.append(cmp.agg(
            F.lit(name).alias("dimension"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("__old").isNull()).alias("inserted"),
            F.count_if(F.col("__old").isNotNull() & ~F.col("__new").eqNullSafe(F.col("__old"))).alias("updated"),
            F.count_if(F.col("__new").eqNullSafe(F.col("__old"))).alias("unchanged"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Daily refresh ----------------------------------------------------------------


def read_state(spark: SparkSession, root: str, run: publish.Run) -> tuple[int | None, int | None, date | None]:
    """Largest patient and provider change ids applied so far, and the day of the last
    daily refresh (all null after a full load, which applies no changes)."""
    marks = read_if_present(spark, publish.run_path(root, run.home(STATE_TABLE), STATE_TABLE), _STATE_SCHEMA)
    row = marks.first() if marks is not None else None
    return tuple(row) if row else (None, None, None)


def write_state(
    spark: SparkSession, src: dict[str, DataFrame], root: str, run_id: str,
    patient_mark: int | None, provider_mark: int | None, refreshed_on,
) -> None:
    """Store the largest change ids of both feeds with a run that applied them;
    an empty feed leaves the earlier mark."""
    marks = spark.range(1).select(
        F.coalesce(
            src["patient_updates"].agg(F.max("change_id")).scalar(), F.lit(patient_mark).cast("long")
        ).alias("patient_change_id"),
        F.coalesce(
            src["provider_updates"].agg(F.max("change_id")).scalar(), F.lit(provider_mark).cast("long")
        ).alias("provider_change_id"),
        F.lit(refreshed_on).cast("date").alias("refreshed_on"),
    )
    marks.write.parquet(publish.run_path(root, run_id, STATE_TABLE))


def pending_changes(changes: DataFrame, since, watermark: int | None) -> DataFrame:
    """Change rows not yet applied: above the watermark when one is stored,
    else dated on or after ``since``."""
    if watermark is None:
        return inc.changed_rows(changes, since, ["updated_date"])
    return changes.where(F.col("change_id") > F.lit(watermark))


def stored_claims(spark: SparkSession, root: str, run: publish.Run, billing: DataFrame) -> DataFrame:
    """All claims known to the warehouse, voided ones marked ``is_void``: those
    stored by an earlier claim feed, and the source's claims besides them."""
    source = billing.withColumn("is_void", F.lit(False))
    stored = read_if_present(spark, publish.run_path(root, run.home(CLAIMS_TABLE), CLAIMS_TABLE), _CLAIMS_SCHEMA)
    if stored is None:
        return source
    return stored.unionByName(source.join(stored.select("billing_id"), "billing_id", "left_anti"))


def refresh_tables(
    prior: dict[str, DataFrame],
    src: dict[str, DataFrame],
    since,
    run_date,
    run_ts: Column,
    patient_changes: DataFrame,
    provider_changes: DataFrame,
    store: Callable[[str, DataFrame], DataFrame],
    delta: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The refreshed dimensions and fact (see module docstring).

    ``store`` writes a dimension, given its name, and reads it back, so that the fact,
    which is declared lazily, looks up the stored versions instead of computing them again.
    ``delta`` are the encounters to load or update, by default those changed since ``since``.
    """
    fact = inc.late_billing_refresh(prior["fact_encounters"], src["billing"], run_ts, include_undated=True)
    dims = dict(prior)
    dims.update(refresh_reference_dimensions(prior, src))
    dims["dim_patient"] = inc.scd2_patient(prior["dim_patient"], patient_changes)
    dims["dim_provider"] = inc.scd2_provider(
        prior["dim_provider"], provider_changes, src["specialties"], src["departments"]
    )
    dims = {n: store(n, dims[n]) for n in DIMENSION_TABLES}
    fact = inc.fact_upsert(fact, src, dims["dim_patient"], dims["dim_provider"], dims, since, run_date, run_ts, delta,
                           loaded=prior["fact_encounters"].select("encounter_id"))
    return {**dims, "fact_encounters": fact}


def refresh_bridges(
    prior: dict[str, DataFrame], src: dict[str, DataFrame], fact: DataFrame, dims: dict[str, DataFrame], since,
    delta: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Replace the bridge rows of encounters the fact upsert inserted or
    updated (the delta encounters present in the new fact)."""
    delta = inc.changed_encounters(src["encounters"], since) if delta is None else delta
    touched = stored(delta.select("encounter_id").join(
        fact.select("encounter_id", "encounter_key"), "encounter_id"
    ))
    dx_links = src["encounter_diagnoses"].join(touched, "encounter_id", "left_semi")
    px_links = src["encounter_procedures"].join(touched, "encounter_id", "left_semi")
    new_dx = diagnosis_links(dx_links, touched, dims["dim_diagnosis"])
    new_px = procedure_links(px_links, touched, dims["dim_procedure"])
    return {
        "bridge_encounter_diagnoses": inc.bridge_refresh(
            prior["bridge_encounter_diagnoses"], new_dx, touched, "bridge_diagnosis_key"),
        "bridge_encounter_procedures": inc.bridge_refresh(
            prior["bridge_encounter_procedures"], new_px, touched, "bridge_procedure_key"),
    }


def _remembering(fact: DataFrame) -> DataFrame:
    """The fact with the values it has now in a column of their own, for
    :func:`changed_facts` to compare the refreshed values with."""
    return fact.withColumn(_BEFORE, F.struct(*REFRESHED_COLUMNS))


def changed_facts(refreshed: DataFrame, run_ts: Column) -> DataFrame:
    """The refreshed rows of a :func:`_remembering` fact that are new or whose values
    changed, stored.

    Refreshes stamp every row they work on with ``run_ts``; most of them come out
    as they were and needn't be written again.
    """
    stamped = refreshed.where(F.col("last_updated") == run_ts)
    differs = ~F.struct(*REFRESHED_COLUMNS).eqNullSafe(F.col(_BEFORE))
    return stored(stamped.where(differs).select(*FACT_COLUMNS))


def _publish_fact_changes(
    spark: SparkSession, root: str, run_id: str, prior_run: publish.Run, changed: DataFrame
) -> publish.Run:
    """Write the months of the ``changed`` fact rows; the run as readers will see its fact."""
    reused = publish.write_changed_partitions(
        spark, root, run_id, prior_run, "fact_encounters", changed, "encounter_id")
    return publish.Run(run_id, reused)


def warehouse_daily_refresh(
    spark: SparkSession,
    src: dict[str, DataFrame],
    root: str,
    since,
    run_date=None,
    job_name: str = DAILY_REFRESH_JOB,
    malformed: DataFrame | None = None,
    retry_skipped: bool = False,
) -> DataFrame:
    """One daily refresh of the warehouse published under ``root``; returns
    the published fact after the run. ``malformed`` are extract lines set aside
    while reading ``src``; they are logged with the run's findings. With
    ``retry_skipped``, encounters that earlier runs had to skip get another chance."""
    prior_run = publish.require_run(spark, root)
    prior = {n: publish.read_table(spark, root, prior_run, n) for n in WAREHOUSE_TABLES}
    src = {**src, "billing": stored_claims(spark, root, prior_run, src["billing"]).where(~F.col("is_void"))}
    prior["fact_encounters"] = prior["fact_encounters"].select(*FACT_COLUMNS)
    patient_mark, provider_mark, _ = read_state(spark, root, prior_run)
    patient_changes = pending_changes(src["patient_updates"], since, patient_mark)
    provider_changes = pending_changes(src["provider_updates"], since, provider_mark)

    run_id = publish.new_run_id()
    run_ts = F.lit(publish.run_timestamp(run_id))
    run_date = run_date or since
    delta = stored(inc.due_encounters(src["encounters"], prior["fact_encounters"], since)) if retry_skipped else None

    def store(name: str, dimension: DataFrame) -> DataFrame:
        publish.write_table(dimension, root, run_id, name)
        return publish.read_run_table(spark, root, run_id, name)

    compared = prior | {"fact_encounters": _remembering(prior["fact_encounters"])}
    tables = refresh_tables(compared, src, since, run_date, run_ts, patient_changes, provider_changes, store, delta)
    changed = changed_facts(tables["fact_encounters"], run_ts)
    run = _publish_fact_changes(spark, root, run_id, prior_run, changed)
    fact = publish.read_table(spark, root, run, "fact_encounters", FACT_COLUMNS)
    bridges = refresh_bridges(prior, src, fact, tables, since, delta)
    for n, df in bridges.items():
        publish.write_table(df, root, run_id, n)

    write_state(spark, src, root, run_id, patient_mark, provider_mark, run_date)

    touched = inc.changed_encounters(src["encounters"], since).select("encounter_id").union(changed.select("encounter_id"))
    check_and_log(spark, root, run_id, src["encounters"], fact, tables["dim_patient"], job_name, malformed, touched)
    publish.mark_published(spark, root, run_id, run.reused | prior_run.kept([CLAIMS_TABLE]))
    return fact


def known_by(src: dict[str, DataFrame], day) -> dict[str, DataFrame]:
    """The sources as a refresh on ``day`` finds them: encounters and changes dated
    before the day, and claims dated up to it or without a date."""
    day = F.lit(day).cast("date")
    changed = {n: src[n].where(F.col("updated_date") < day) for n in ("encounters", "patient_updates", "provider_updates")}
    claims = src["billing"].where(F.col("claim_date").isNull() | (F.col("claim_date") <= day))
    return {**src, **changed, "billing": claims}


def catch_up(spark: SparkSession, src: dict[str, DataFrame], root: str, loaded_on: date, days: Sequence[date]) -> DataFrame:
    """Run the daily refreshes of ``days``, in order, that the warehouse under ``root``
    has missed since its full load of ``loaded_on``; returns the published fact.

    Each refresh sees only what was known on its day and also retries encounters
    skipped before, so a fact's load date is the first of the days on which it could be
    loaded. Days up to the last refresh are passed over: a series that was stopped
    goes on where it stopped, and one that is complete changes nothing.
    """
    since = read_state(spark, root, publish.require_run(spark, root))[2] or loaded_on
    for day in sorted(d for d in days if d > since):
        warehouse_daily_refresh(spark, known_by(src, day), root, since, day, retry_skipped=True)
        since = day
    return publish.read_table(spark, root, publish.require_run(spark, root), "fact_encounters", FACT_COLUMNS)


def claim_feed_refresh(
    spark: SparkSession, billing: DataFrame, updates: DataFrame, root: str
) -> DataFrame:
    """Apply a feed of new, corrected and voided claims to the warehouse under
    ``root``; returns the published fact after the run.

    No date decides what is late: every encounter that a changed claim left or
    joined gets its billing measures recomputed. Only the claims and the months
    of changed facts are written; all else stays in the earlier runs.
    """
    prior_run = publish.require_run(spark, root)
    run_id = publish.new_run_id()
    before = stored_claims(spark, root, prior_run, billing)
    publish.write_table(inc.apply_claim_updates(before, updates), root, run_id, CLAIMS_TABLE)
    after = publish.read_run_table(spark, root, run_id, CLAIMS_TABLE)

    prior_fact = publish.read_table(spark, root, prior_run, "fact_encounters", FACT_COLUMNS)
    touched = inc.rebilled_encounters(before, after, updates)
    run_ts = F.lit(publish.run_timestamp(run_id))
    billed = inc.rebill(_remembering(prior_fact), after.where(~F.col("is_void")), touched, run_ts)
    run = _publish_fact_changes(spark, root, run_id, prior_run, changed_facts(billed, run_ts))
    kept = [t for t in (*WAREHOUSE_TABLES, STATE_TABLE) if t != "fact_encounters"]
    publish.mark_published(spark, root, run_id, run.reused | prior_run.kept(kept))
    return publish.read_table(spark, root, run, "fact_encounters", FACT_COLUMNS)


def backfill_months(
    spark: SparkSession, claims: DataFrame, root: str, months: Sequence[tuple[int, int]]
) -> DataFrame:
    """Bill the facts admitted in ``months`` (year, month) anew from ``claims``;
    returns the published fact after the run.

    Only these months are read and written. A claim that has moved to an encounter
    of another month is missing until that month is reloaded too.
    """
    prior_run = publish.require_run(spark, root)
    run_id = publish.new_run_id()
    run_ts = F.lit(publish.run_timestamp(run_id))
    chosen = F.struct("encounter_year", "encounter_month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in months])
    facts = publish.read_table(spark, root, prior_run, "fact_encounters", FACT_COLUMNS).where(chosen)
    billed = inc.rebill(_remembering(facts), claims, facts.select("encounter_id"), run_ts)
    changed = changed_facts(billed, run_ts)
    require_patients(changed, publish.read_table(spark, root, prior_run, "dim_patient"), run_id)
    run = _publish_fact_changes(spark, root, run_id, prior_run, changed)
    kept = [t for t in (*WAREHOUSE_TABLES, STATE_TABLE, CLAIMS_TABLE) if t != "fact_encounters"]
    publish.mark_published(spark, root, run_id, run.reused | prior_run.kept(kept))
    return publish.read_table(spark, root, run, "fact_encounters", FACT_COLUMNS)
