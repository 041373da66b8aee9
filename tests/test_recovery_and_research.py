"""Recovered encounters and the research extract, against plain Python."""

from __future__ import annotations

import hashlib
import hmac
from collections import defaultdict

from pyspark.sql import functions as F

from wardstar.operators.facts import fact_encounters
from wardstar.plans.loads import warehouse_full_load
from wardstar.plans.recovery import recover_skipped
from wardstar.plans.research import research_extract
from wardstar.plans.warehouse import build_dimensions
from wardstar.schemas import FACT_COLUMNS
from wardstar.session import materialize, scratch_path
from wardstar.sources import publish
from wardstar.sources.tables import read_sources

from tests.conftest import rows_of

BRIDGES = ("bridge_encounter_diagnoses", "bridge_encounter_procedures")


def test_skipped_encounters_load_once_their_patients_are_known(spark, sf0001):
    src = read_sources(spark, sf0001)
    # Every fifth patient is unknown at first; those with an even id come with the feed.
    late = src["patients"].where("patient_id % 5 = 0")
    feed = late.where("patient_id % 2 = 0").withColumn("change_id", F.col("patient_id") + 10**9)
    after = {**src, "patient_updates": src["patient_updates"].where("patient_id % 5 <> 0").unionByName(feed)}
    before = {**src, "patients": src["patients"].where("patient_id % 5 <> 0")}
    root = scratch_path(spark, "recovery")
    old = rows_of(warehouse_full_load(spark, before, root))
    outcome = {r["encounter_id"]: r for r in recover_skipped(spark, after, root, "2024-02-01").collect()}

    patients = {r[0] for t in (before["patients"], after["patient_updates"]) for r in t.select("patient_id").collect()}
    encounters = {r["encounter_id"]: r for r in src["encounters"].collect()}
    kept = {r[1] for r in old}
    assert set(outcome) == set(encounters) - kept
    for i, r in outcome.items():
        e = encounters[i]
        if e["encounter_date"] is None:
            assert r["missing"] == "encounter_date"
        elif e["encounter_type"] is None:
            assert r["missing"] == "encounter_type"
        else:
            assert (r["missing"] == "patient") == (e["patient_id"] not in patients)
        assert r["loaded"] == (r["missing"] is None) == (r["specialty_id"] is not None)
    loaded = {i for i, r in outcome.items() if r["loaded"]}
    assert loaded

    fact = publish.read_published(spark, root, "fact_encounters")
    assert rows_of(fact.join(spark.createDataFrame([(i,) for i in kept], "encounter_id long"), "encounter_id", "left_semi")
                   .select(*FACT_COLUMNS)) == old
    assert {r[0] for r in fact.select("encounter_id").collect()} == kept | loaded
    # New rows equal those of a full load that knew the patients, but for keys and dates.
    values = ["encounter_id", "diagnosis_count", "procedure_count", "total_allowed_amount", "previous_discharge_date", "is_readmission"]
    whole = scratch_path(spark, "whole")
    warehouse_full_load(spark, src, whole)
    expected = {r[0]: r for r in rows_of(publish.read_published(spark, whole, "fact_encounters").select(values))}
    found = {r[0]: r for r in rows_of(fact.select(values))}
    both = loaded & set(expected)
    assert both and all(found[i] == expected[i] for i in both)
    for bridge in BRIDGES:
        keys = ["encounter_id", "diagnosis_id" if "diag" in bridge else "procedure_id"]
        rows = [rows_of(publish.read_published(spark, r, bridge).select(keys)) for r in (root, whole)]
        assert [r for r in rows[0] if r[0] in both] == [r for r in rows[1] if r[0] in both]

    log = publish.read_error_log(spark, root).where("error_message like 'encounter skipped%'")
    logged = [r[0] for r in log.select("source_record_id").collect()]
    assert all(logged.count(i) == 1 for i in set(outcome) - loaded)
    again = recover_skipped(spark, after, root).collect()
    assert {r["encounter_id"] for r in again} == set(outcome) - loaded and not any(r["loaded"] for r in again)
    assert publish.read_published(spark, root, "fact_encounters").count() == len(kept | loaded)


def test_research_extract_withholds_small_groups(spark, sf001):
    src = read_sources(spark, sf001)
    dims = build_dimensions(spark, src)
    fact, patient = materialize(fact_encounters(src, dims)), materialize(dims["dim_patient"])
    secret = b"made up for this test"
    people = {r["patient_key"]: r for r in patient.collect()}
    groups, first, rows = defaultdict(set), {}, fact.collect()

    def group(r):
        p = people[r["patient_key"]]
        return p["age_group"], p["gender"], r["encounter_type_name"], r["encounter_year"]

    for r in rows:
        pid = people[r["patient_key"]]["patient_id"]
        groups[group(r)].add(pid)
        first[pid] = min(first.get(pid, r["encounter_date"]), r["encounter_date"])
    expected = []
    for r in rows:
        if len(groups[group(r)]) >= 11:
            pid = people[r["patient_key"]]["patient_id"]
            code = hmac.new(secret, str(pid).encode(), hashlib.sha256).hexdigest()
            day = (r["encounter_date"].date() - first[pid].date()).days
            expected.append((code, *group(r)[:2], group(r)[3], day, group(r)[2], r["diagnosis_count"]))
    out = research_extract(fact, patient, secret)
    got = out.select("person", "age_group", "gender", "encounter_year", "visit_day", "encounter_type_name", "diagnosis_count")
    assert 0 < len(expected) < len(rows)
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, expected))
    assert not {c for c in out.columns if c.endswith(("_id", "_key", "_date"))}
