"""Refreshes that write only the months they change, against whole rebuilds."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tests.conftest import rows_of
from wardstar.operators.facts import billing_rollup
from wardstar.operators.incremental import apply_claim_updates
from wardstar.plans.loads import warehouse_full_load
from wardstar.plans.refresh import backfill_months, warehouse_daily_refresh
from wardstar.session import scratch_path
from wardstar.sources import publish
from wardstar.sources.tables import read_sources, read_table

MEASURES = ["encounter_id", "total_claim_amount", "total_allowed_amount", "billing_count"]


def written_months(spark, root):
    """Months that the current run wrote itself."""
    run = publish.current_run(spark, root)
    folder = Path(publish.run_path(root, run.run_id, "fact_encounters").removeprefix("file:"))
    return {tuple(int(part.split("=")[1]) for part in (p.parent.name, p.name)) for p in folder.glob("*/encounter_month=*")}


def test_chosen_months_are_billed_anew_and_all_others_stay(spark, sf0001):
    src = read_sources(spark, sf0001)
    updates = read_table(spark, sf0001, "claim_updates")
    claims = apply_claim_updates(src["billing"].withColumn("is_void", F.lit(False)), updates).where("not is_void")
    root = scratch_path(spark, "months")
    before = {r["encounter_id"]: r for r in warehouse_full_load(spark, src, root).collect()}
    billed = {r["encounter_id"]: tuple(r)[1:] for r in billing_rollup(src["encounters"], claims).collect()}
    months = [(2024, 3), (2021, 7)]
    for _ in range(2):  # a second reload changes nothing, and writes nothing
        after = {r["encounter_id"]: r for r in backfill_months(spark, claims, root, months).collect()}
        assert after.keys() == before.keys()
        for i, row in after.items():
            chosen = (row["encounter_year"], row["encounter_month"]) in months
            old = before[i]
            expected = billed[i] if chosen else tuple(old[c] for c in MEASURES[1:])
            assert tuple(row[c] for c in MEASURES[1:]) == expected
            assert {c: row[c] for c in ("patient_key", "encounter_date", "diagnosis_count")} == {
                c: old[c] for c in ("patient_key", "encounter_date", "diagnosis_count")
            }
        assert written_months(spark, root) <= set(months)
    assert not written_months(spark, root)

    everywhere = sorted({(r["encounter_year"], r["encounter_month"]) for r in before.values()}, reverse=True)
    backfill_months(spark, claims, root, everywhere[:40])
    whole = backfill_months(spark, claims, root, everywhere[40:])
    assert {r["encounter_id"]: tuple(r)[1:] for r in whole.select(*MEASURES).collect()} == {i: billed[i] for i in before}


def test_daily_refresh_writes_and_logs_only_what_it_touched(spark, sf0001):
    src = read_sources(spark, sf0001)
    # Everything is known but the outpatient visits changed since March 2025.
    new = (F.col("updated_date") >= "2025-03-01") & (F.col("encounter_type") == "Outpatient")
    older = {**src, "encounters": src["encounters"].where(~F.coalesce(new, F.lit(False)))}
    root = scratch_path(spark, "daily")
    loaded = warehouse_full_load(spark, older, root, as_of="2026-12-31")
    months = {(r[0], r[1]) for r in loaded.select("encounter_year", "encounter_month").distinct().collect()}
    first = warehouse_daily_refresh(spark, src, root, "2025-03-01")
    added = first.join(loaded.select("encounter_id"), "encounter_id", "left_anti")
    own = written_months(spark, root)
    assert {(r[0], r[1]) for r in added.select("encounter_year", "encounter_month").distinct().collect()} <= own
    assert own and len(own) < len(months) / 2
    log = publish.read_error_log(spark, root).where("etl_job_name = 'warehouse_daily_refresh' and source_record_id is not null")
    touched = src["encounters"].where("updated_date >= '2025-03-01' or encounter_date >= '2025-03-01'")
    changed = first.where(F.col("last_updated") == F.lit(publish.run_timestamp(publish.current_run(spark, root).run_id)))
    ids = {r[0] for df in (touched, changed) for r in df.select("encounter_id").collect()}
    assert {r["source_record_id"] for r in log.collect()} <= ids and log.count() > 0

    # Once more: the same warehouse, nothing left to write, and every table still readable.
    again = warehouse_daily_refresh(spark, src, root, "2025-03-01")
    stable = [c for c in first.columns if c not in ("load_date", "last_updated")]
    assert rows_of(again.select(stable)) == rows_of(first.select(stable))
    assert not written_months(spark, root)
