"""Incremental maintenance of the warehouse.

Plain Parquet has no MERGE or UPDATE, so every operator here is a function
from (old state, changes) to new state, written as joins and windows; the
caller writes the result into a new run folder and publishes it.

Slowly changing dimensions are replayed set-based. After a change row is
applied, the current version's tracked attributes equal that row's (either a
new version was opened from it, or nothing changed because they were already
equal). So a change row opens a version exactly when its tracked attributes
differ, null-safely, from those of the entity's previous change row (or, for
the first one, from the current version). That needs one ``lag`` per entity
instead of a sequential loop over changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions.dates import as_column, calendar_days, date_key, day_start
from wardstar.functions.keys import keys_above
from wardstar.operators.dimensions import patient_version, provider_version
from wardstar.operators.facts import (
    attribute_columns,
    billing_totals,
    link_counts,
)
from wardstar.operators.readmission import readmission_columns
from wardstar.schemas import FACT_COLUMNS, PATIENT_DIM_COLUMNS, PROVIDER_DIM_COLUMNS
from wardstar.session import stored

PATIENT_TRACKED = ["first_name", "last_name", "gender", "date_of_birth", "mrn"]
PROVIDER_TRACKED = ["specialty_id", "department_id"]
BILLING_MEASURES = ["total_claim_amount", "total_allowed_amount", "billing_count"]

# The five standard encounter types and their categories.
ENCOUNTER_TYPE_SEED = [
    ("Outpatient", "Ambulatory"),
    ("Inpatient", "Acute"),
    ("ER", "Emergency"),
    ("Observation", "Acute"),
    ("Telemedicine", "Virtual"),
]


# Change capture ---------------------------------------------------------------


def changed_rows(
    df: DataFrame, since, date_cols: Sequence[str] = (), time_cols: Sequence[str] = ()
) -> DataFrame:
    """Rows where any listed date column is on or after ``since``, or any
    listed timestamp column is at or after ``since`` 00:00. A null value
    alone never qualifies. The predicate reaches the Parquet scan."""
    # A null comparison drops the row, as it should, and keeps the predicate
    # simple enough to be pushed into the Parquet scan.
    return df.where(_on_or_after(since, date_cols, time_cols))


def _on_or_after(since, date_cols: Sequence[str], time_cols: Sequence[str]) -> Column:
    since_date = as_column(since).cast("date")
    conds = [F.col(c) >= since_date for c in date_cols]
    conds += [F.col(c) >= day_start(since) for c in time_cols]
    return reduce(lambda a, b: a | b, conds)


def changed_encounters(encounters: DataFrame, since) -> DataFrame:
    """Encounters changed (``updated_date``) or admitted on or after ``since``."""
    return changed_rows(encounters, since, ["updated_date"], ["encounter_date"])


def due_encounters(encounters: DataFrame, fact: DataFrame, since) -> DataFrame:
    """Encounters changed or admitted on or after ``since``, and all earlier ones
    that ``fact`` lacks because a load had to skip them."""
    loaded = fact.select("encounter_id", F.lit(True).alias("__loaded"))
    due = F.col("__loaded").isNull() | _on_or_after(since, ["updated_date"], ["encounter_date"])
    return encounters.join(loaded, "encounter_id", "left").where(due).drop("__loaded")


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change id; a row sent twice carries the same values."""
    return changes.dropDuplicates(["change_id"])


# Type 2 dimensions --------------------------------------------------------------


def opening_changes(
    current: DataFrame, changes: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """The change rows that open a new version (see the module docstring)."""
    base = current.select(key, *tracked).withColumn("__seq", F.lit(None).cast("long"))
    chain = base.unionByName(changes.withColumn("__seq", F.col("change_id")), allowMissingColumns=True)
    order = Window.partitionBy(key).orderBy(F.col("__seq").asc_nulls_first())
    for c in tracked:
        chain = chain.withColumn(f"__prev_{c}", F.lag(c).over(order))
    chain = chain.withColumn("__has_prev", F.lag(F.lit(1)).over(order).isNotNull())
    differs = reduce(
        lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"__prev_{c}")) for c in tracked]
    )
    opens = F.col("__seq").isNotNull() & (~F.col("__has_prev") | differs)
    return chain.where(opens).drop("__seq", "__has_prev", *[f"__prev_{c}" for c in tracked])


def apply_versions(
    dim: DataFrame, new_versions: DataFrame, key: str, surrogate: str, columns: Sequence[str],
    keymap: DataFrame | None = None,
) -> DataFrame:
    """Merge new versions (one per opening change, carrying ``change_id``)
    into a versioned dimension.

    Each new version ends where the entity's next one starts; the last is
    current. A current version that a new one supersedes is closed at the
    first new start. New versions get keys above the dimension's largest,
    in change order (or, given ``keymap`` of change_id to key, that key);
    existing versions keep theirs.
    """
    order = Window.partitionBy(key).orderBy("change_id")
    chained = (
        new_versions.withColumn("effective_end_date", F.lead("effective_start_date").over(order))
        .withColumn("is_current", F.col("effective_end_date").isNull())
    )
    if keymap is None:
        keyed = keys_above(dim, surrogate, chained, ["change_id"], surrogate).select(*columns)
    else:
        keyed = chained.join(keymap.select("change_id", surrogate), "change_id").select(*columns)

    first_start = new_versions.groupBy(key).agg(
        F.min_by("effective_start_date", "change_id").alias("__first_start")
    )
    supersede = F.col("is_current") & F.col("__first_start").isNotNull()
    closed = dim.join(first_start, key, "left").select(
        *[
            F.when(supersede, F.col("__first_start")).otherwise(F.col(c)).alias(c)
            if c == "effective_end_date"
            else (F.col(c) & ~supersede).alias(c)
            if c == "is_current"
            else F.col(c)
            for c in columns
        ]
    )
    return closed.unionByName(keyed)


def scd2_patient(dim_patient: DataFrame, patient_updates: DataFrame) -> DataFrame:
    """Replay patient changes (change id order, copies once) into the
    versioned patient dimension. A difference in names, gender, birth date or
    mrn opens a version at the change's date, with age taken at that date.
    Returns every version."""
    current = dim_patient.where(F.col("is_current"))
    opens = opening_changes(current, distinct_changes(patient_updates), "patient_id", PATIENT_TRACKED)
    versions = patient_version(opens, F.col("updated_date"), carry=["change_id"])
    return apply_versions(dim_patient, versions, "patient_id", "patient_key", PATIENT_DIM_COLUMNS)


def scd2_provider(
    dim_provider: DataFrame, provider_updates: DataFrame, specialties: DataFrame, departments: DataFrame
) -> DataFrame:
    """Replay provider changes into the versioned provider dimension. Only a
    specialty or department move opens a version; the new version takes all
    of the change row's columns."""
    current = dim_provider.where(F.col("is_current"))
    opens = opening_changes(current, distinct_changes(provider_updates), "provider_id", PROVIDER_TRACKED)
    versions = provider_version(opens, specialties, departments, F.col("updated_date"), carry=["change_id"])
    return apply_versions(dim_provider, versions, "provider_id", "provider_key", PROVIDER_DIM_COLUMNS)


def patient_type1_overwrite(
    patients: DataFrame, patient_updates: DataFrame, dim_patient: DataFrame, as_of, age_at
) -> DataFrame:
    """Overwrite mode: one current row per patient with the latest values.

    Values come from the change with the highest id, else from the master
    row; age is taken at ``age_at``. Known patients start at ``as_of`` and
    keep their dimension key; new ones start at their first change and get
    keys above the dimension's largest, in patient id order.
    """
    latest = (
        patient_updates.groupBy("patient_id")
        .agg(
            F.max_by(F.struct(*PATIENT_TRACKED), "change_id").alias("v"),
            F.min("updated_date").alias("first_change"),
        )
        .select("patient_id", "first_change", *[F.col(f"v.{c}").alias(c) for c in PATIENT_TRACKED])
    )
    base = patients.select("patient_id", *PATIENT_TRACKED).withColumn("__known", F.lit(True))
    merged = base.join(latest, "patient_id", "full_outer").select(
        "patient_id",
        *[
            F.when(F.col("first_change").isNotNull(), latest[c]).otherwise(base[c]).alias(c)
            for c in PATIENT_TRACKED
        ],
        F.when(F.col("__known"), as_column(as_of).cast("date"))
        .otherwise(F.col("first_change"))
        .alias("start"),
        F.coalesce(F.col("__known"), F.lit(False)).alias("__known"),
    )
    shaped = patient_version(merged, F.col("start"), carry=["__known"], age_at=age_at)
    keys = dim_patient.groupBy("patient_id").agg(F.min("patient_key").alias("patient_key"))
    known = shaped.where(F.col("__known")).join(keys, "patient_id", "left")
    new = keys_above(dim_patient, "patient_key", shaped.where(~F.col("__known")), ["patient_id"], "patient_key")
    return known.select(*PATIENT_DIM_COLUMNS).unionByName(new.select(*PATIENT_DIM_COLUMNS))


def scd2_audit_versions(dim: DataFrame) -> DataFrame:
    """Versions reduced to the columns the integrity audit reads."""
    return dim.select("patient_id", "effective_start_date", "effective_end_date", "is_current")


# Type 1 dimensions ----------------------------------------------------------------


def scd1_upsert(
    dim: DataFrame, changes: DataFrame, key: str, surrogate: str, update_cols: Sequence[str],
    insert_cols: Sequence[str] | None = None, buckets: int | None = None,
) -> DataFrame:
    """Overwrite ``update_cols`` where a change row exists (nulls included)
    and insert unknown ids with ``insert_cols`` (default: the update columns);
    existing rows keep their key, new rows get keys above the largest.
    Applying the same changes twice gives the same table. ``buckets=1`` suits
    tables of a known small size (see :func:`assign_surrogate_keys`)."""
    insert_cols = list(insert_cols or update_cols)
    columns = dim.columns
    chg = changes.select(key, *{*update_cols, *insert_cols})
    d, c = dim.alias("d"), chg.alias("c")
    matched = d.join(c, F.col(f"d.{key}") == F.col(f"c.{key}"), "left").select(
        *[
            F.when(F.col(f"c.{key}").isNotNull(), F.col(f"c.{col}")).otherwise(F.col(f"d.{col}")).alias(col)
            if col in update_cols
            else F.col(f"d.{col}")
            for col in columns
        ]
    )
    new_rows = chg.join(dim.select(key), key, "left_anti")
    shaped_new = new_rows.select(
        *[F.col(col) if col in insert_cols or col == key else F.lit(None).cast(dim.schema[col].dataType).alias(col)
          for col in columns if col != surrogate]
    )
    keyed = keys_above(dim, surrogate, shaped_new, [key], surrogate, buckets).select(*columns)
    return matched.unionByName(keyed)


def encounter_type_seed(dim_encounter_type: DataFrame, seed=ENCOUNTER_TYPE_SEED) -> DataFrame:
    """Upsert the standard types with their categories, matching names
    exactly; other names get a null category; existing keys are kept."""
    spark = dim_encounter_type.sparkSession
    seed_df = spark.createDataFrame(seed, "encounter_type_name string, encounter_type_category string")
    base = dim_encounter_type.select("encounter_type_key", "encounter_type_name")
    existing = base.join(F.broadcast(seed_df), "encounter_type_name", "left")
    new = keys_above(
        base, "encounter_type_key", seed_df.join(base, "encounter_type_name", "left_anti"),
        ["encounter_type_name"], "encounter_type_key", buckets=1,
    )
    cols = ["encounter_type_key", "encounter_type_name", "encounter_type_category"]
    return existing.select(*cols).unionByName(new.select(*cols))


def add_encounter_types(dim_encounter_type: DataFrame, encounters: DataFrame) -> DataFrame:
    """Add types seen in ``encounters`` that the dimension lacks."""
    names = (
        encounters.where(F.col("encounter_type").isNotNull())
        .select(F.col("encounter_type").alias("encounter_type_name")).distinct()
        .join(dim_encounter_type.select("encounter_type_name"), "encounter_type_name", "left_anti")
    )
    new = keys_above(dim_encounter_type, "encounter_type_key", names, ["encounter_type_name"],
                     "encounter_type_key", buckets=1)
    return dim_encounter_type.unionByName(new, allowMissingColumns=True)


# Point-in-time lookup -------------------------------------------------------------


def provider_as_of_lookup(encounters: DataFrame, provider_versions: DataFrame) -> DataFrame:
    """The provider version valid at each encounter's admission.

    A version covers ``[start 00:00, end 00:00)`` (open when the end is
    null); a provider's earliest version also covers all earlier times, and
    empty versions (end not after start) are never picked. The version table
    grows with the providers, so adaptive execution picks broadcast or a
    shuffle join; busy providers' partitions are split by its skew handling.
    """
    v = provider_versions.where(
        F.col("effective_end_date").isNull() | (F.col("effective_end_date") > F.col("effective_start_date"))
    )
    first = Window.partitionBy("provider_id")
    v = v.select(
        F.col("provider_id").alias("__v_provider"),
        F.col("provider_key").alias("__v_key"),
        F.col("specialty_id").alias("__v_specialty"),
        F.col("effective_start_date").alias("__v_start"),
        F.col("effective_end_date").alias("__v_end"),
        (F.col("effective_start_date") == F.min("effective_start_date").over(first)).alias("__v_first"),
    )
    enc = encounters.where(F.col("provider_id").isNotNull() & F.col("encounter_date").isNotNull()).select(
        "encounter_id", "provider_id", "encounter_date"
    )
    cond = (
        (F.col("provider_id") == F.col("__v_provider"))
        & (F.col("__v_first") | (F.col("__v_start").cast("timestamp_ntz") <= F.col("encounter_date")))
        & (F.col("__v_end").isNull() | (F.col("encounter_date") < F.col("__v_end").cast("timestamp_ntz")))
    )
    return enc.join(v, cond).select(
        "encounter_id", "provider_id",
        F.col("__v_key").alias("provider_key"),
        F.col("__v_specialty").alias("specialty_id"),
        F.col("__v_start").alias("effective_start_date"),
    )


# Fact maintenance ----------------------------------------------------------------


def late_billing_refresh(
    prior_fact: DataFrame, billing: DataFrame, run_ts: Column, include_undated: bool = False
) -> DataFrame:
    """Recompute the billing measures of fact rows that received a claim
    dated after the row's load date, from all of the encounter's claims.

    With ``include_undated``, a claim without a date also touches its row
    (it cannot be placed before the load). Returns the whole fact; touched
    rows get ``last_updated = run_ts``.
    """
    totals = billing_totals(
        billing, F.max("claim_date").alias("__latest"), F.count_if(F.col("claim_date").isNull()).alias("__undated"))
    late = F.col("__latest") > F.col("load_date")
    if include_undated:
        late = F.coalesce(late, F.lit(False)) | (F.col("__undated") > 0)
    return _rebilled(prior_fact, totals, late, run_ts)


def rebill(prior_fact: DataFrame, billing: DataFrame, touched: DataFrame, run_ts: Column) -> DataFrame:
    """The fact with the billing measures of the ``touched`` encounters (one
    row per id) recomputed from all their claims; other rows stay as they are."""
    totals = billing_totals(billing.join(touched, "encounter_id", "left_semi"))
    fresh = touched.join(totals, "encounter_id", "left").withColumn("__touched", F.lit(True))
    return _rebilled(prior_fact, fresh, F.col("__touched"), run_ts)


def _rebilled(prior_fact: DataFrame, totals: DataFrame, touched: Column, run_ts: Column) -> DataFrame:
    """The fact with the measures in ``totals`` where ``touched`` holds, which may
    refer to further columns of ``totals``."""
    fresh = totals.withColumnsRenamed({c: f"__new_{c}" for c in BILLING_MEASURES})
    new = {
        **{c: _measure(F.col(f"__new_{c}"), c) for c in BILLING_MEASURES},
        "last_updated": run_ts.cast("timestamp_ntz"),
    }
    return prior_fact.join(fresh, "encounter_id", "left").select(
        *[F.when(touched, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in prior_fact.columns]
    )


def _measure(value: Column, name: str) -> Column:
    """A count or amount of the fact: zero where nothing was counted or billed."""
    kind = "decimal(12,2)" if name.startswith("total_") else "long"
    return F.coalesce(value, F.lit(0).cast(kind)).cast(kind)


def apply_claim_updates(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply corrected, new and voided claims in change id order.

    Both ``claims`` and the result carry ``is_void``: a voided claim stays as a
    marked row, so that a later run knows it was withdrawn. The last change
    of a claim decides all its values, nulls included, whatever its dates; so
    applying the same feed again changes nothing.
    """
    values = [c for c in claims.columns if c != "billing_id"]
    last = (
        updates.groupBy("billing_id")
        .agg(F.max_by(F.struct(*values), "change_id").alias("v"))
        .select("billing_id", *[F.col(f"v.{c}").alias(c) for c in values])
    )
    return claims.join(last.select("billing_id"), "billing_id", "left_anti").unionByName(last)


def rebilled_encounters(before: DataFrame, after: DataFrame, updates: DataFrame) -> DataFrame:
    """Encounters that a changed claim belonged to before or belongs to now."""
    changed = updates.select("billing_id").distinct()
    return (
        before.select("billing_id", "encounter_id")
        .unionByName(after.select("billing_id", "encounter_id"))
        .join(changed, "billing_id", "left_semi")
        .where(F.col("encounter_id").isNotNull())
        .select("encounter_id").distinct()
    )


def keyed_delta(
    delta: DataFrame,
    patients_dim: DataFrame,
    provider_versions: DataFrame,
    dims: dict[str, DataFrame],
) -> DataFrame:
    """Delta encounters with dimension keys: the patient's current version,
    the provider version at admission and that version's specialty, the
    encounter's department and type. Encounters missing any are dropped."""
    patient = patients_dim.where(F.col("is_current")).select("patient_id", "patient_key")
    as_of = provider_as_of_lookup(delta, provider_versions).select(
        "encounter_id", "provider_key", F.col("specialty_id").alias("provider_specialty_id")
    )
    specialty = dims["dim_specialty"].select(
        F.col("specialty_id").alias("provider_specialty_id"), "specialty_key", "specialty_name"
    )
    department = dims["dim_department"].select("department_id", "department_key")
    etype = dims["dim_encounter_type"].select(
        F.col("encounter_type_name").alias("encounter_type"), "encounter_type_key"
    )
    return (
        delta.where(F.col("encounter_date").isNotNull())
        .join(F.broadcast(etype), "encounter_type")
        .join(F.broadcast(department), "department_id")
        .join(as_of, "encounter_id")
        .join(F.broadcast(specialty), "provider_specialty_id")
        .join(patient, "patient_id")
    )


def fact_upsert(
    prior_fact: DataFrame,
    src: dict[str, DataFrame],
    patients_dim: DataFrame,
    provider_versions: DataFrame,
    dims: dict[str, DataFrame],
    since,
    run_date,
    run_ts: Column,
    delta: DataFrame | None = None,
    loaded: DataFrame | None = None,
) -> DataFrame:
    """Insert new and update changed fact rows from the encounter delta.

    * Delta: encounters changed or admitted on or after ``since``, if not given.
    * New accepted delta encounters are inserted (keys as in
      :func:`keyed_delta`).
    * Delta encounters already in the fact keep their keys and get fresh
      discharge columns, code counts and billing measures.
    * Every completed stay of a patient with a delta encounter gets its
      readmission columns recomputed over all encounters.
    * Other rows are unchanged. Inserted and updated rows get
      ``load_date = run_date`` and ``last_updated = run_ts``.

    Further columns of ``prior_fact`` are passed on, null in inserted rows.
    ``loaded`` holds the encounter ids of ``prior_fact``, where these are cheaper to
    read than the fact itself.
    """
    encounters = src["encounters"]
    delta = changed_encounters(encounters, since) if delta is None else delta
    existing = prior_fact.select("encounter_id") if loaded is None else loaded
    # Only the delta's own links and claims are counted, however many there are in all.
    ids = delta.select("encounter_id")
    dx, px = link_counts(
        src["encounter_diagnoses"].join(ids, "encounter_id", "left_semi"),
        src["encounter_procedures"].join(ids, "encounter_id", "left_semi"),
    )
    bill = billing_totals(src["billing"].join(ids, "encounter_id", "left_semi"))
    measures = ["diagnosis_count", "procedure_count", *BILLING_MEASURES]
    fresh = (
        delta.select("encounter_id", F.col("discharge_date").alias("__discharge"), F.lit(True).alias("__in_delta"))
        .join(dx, "encounter_id", "left").join(px, "encounter_id", "left").join(bill, "encounter_id", "left")
        .withColumnsRenamed({c: f"__{c}" for c in measures})
    )

    # Readmission repair: every encounter of a patient with a delta encounter.
    affected = delta.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    history = encounters.join(affected, "patient_id", "left_semi")
    readmission = ["previous_discharge_date", "days_since_last_discharge", "is_readmission"]
    repaired = (
        history.select("encounter_id", F.lit(True).alias("__affected"))
        .join(readmission_columns(history).drop("patient_id"), "encounter_id", "left")
        .withColumn("is_readmission", F.coalesce("is_readmission", F.lit(False)))
        .withColumnsRenamed({c: f"__{c}" for c in readmission})
    )

    # Everything below meets on encounter_id, so a fact row is shuffled once.
    new = {c: _measure(F.col(f"__{c}"), c) for c in measures}
    new["load_date"] = as_column(run_date).cast("date")
    stamp = run_ts.cast("timestamp_ntz")

    discharge = F.col("__discharge")
    new_or_updated = {
        **new,
        "discharge_date": discharge,
        "discharge_date_key": date_key(discharge),
        "length_of_stay_days": calendar_days(F.col("encounter_date"), discharge).cast("int"),
    }
    in_delta, is_affected = F.col("__in_delta"), F.col("__affected")
    updated = prior_fact.join(fresh, "encounter_id", "left").join(repaired, "encounter_id", "left").select(
        *[
            F.when(in_delta, new_or_updated[c]).otherwise(F.col(c)).alias(c)
            if c in new_or_updated
            else F.when(is_affected, F.col(f"__{c}")).otherwise(F.col(c)).alias(c)
            if c in readmission
            else F.when(in_delta | is_affected, stamp).otherwise(F.col(c)).alias(c)
            if c == "last_updated"
            else F.col(c)
            for c in FACT_COLUMNS
        ],
        *[c for c in prior_fact.columns if c not in FACT_COLUMNS],
    )

    added = keyed_delta(delta.join(existing, "encounter_id", "left_anti"), patients_dim, provider_versions, dims)
    inserted = (
        added.select(
            F.col("encounter_id").alias("encounter_key"), "encounter_id", "patient_key", "provider_key",
            "specialty_key", "department_key", "encounter_type_key", "encounter_date", "discharge_date",
            "specialty_name", *attribute_columns(),
        )
        .join(fresh, "encounter_id", "left").join(repaired, "encounter_id", "left")
        .withColumns({**new, **{c: F.col(f"__{c}") for c in readmission}, "last_updated": stamp})
        .select(*FACT_COLUMNS)
    )
    return updated.unionByName(inserted, allowMissingColumns=True)


def bridge_refresh(
    prior_bridge: DataFrame,
    new_bridge_rows: DataFrame,
    touched: DataFrame,
    surrogate: str,
) -> DataFrame:
    """Replace the bridge rows of ``touched`` encounters by ``new_bridge_rows``
    (the current links, without a bridge key) and keep all other rows. A replacement row
    equal to an old one keeps the old key; others get keys above the largest."""
    natural = [c for c in new_bridge_rows.columns if not c.endswith("_key")]
    cols = prior_bridge.columns
    keep = prior_bridge.join(touched, "encounter_id", "left_anti")
    old = prior_bridge.join(touched, "encounter_id", "left_semi").select(
        F.col(surrogate).alias("__old_key"), *[F.col(c).alias(f"__old_{c}") for c in natural]
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__old_{c}")) for c in natural])
    # Stored, as the new keys need several passes over these rows.
    matched = stored(new_bridge_rows.join(old, same, "left").drop(*[f"__old_{c}" for c in natural]))
    reused = matched.where(F.col("__old_key").isNotNull()).withColumnRenamed("__old_key", surrogate)
    fresh = keys_above(
        prior_bridge, surrogate, matched.where(F.col("__old_key").isNull()).drop("__old_key"),
        natural, surrogate,
    )
    return keep.select(*cols).unionByName(reused.select(*cols)).unionByName(fresh.select(*cols))
