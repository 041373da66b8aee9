"""Missed daily refreshes made up for in a series, against plain Python."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import functions as F

from tests.conftest import rows_of
from wardstar.plans.loads import warehouse_full_load
from wardstar.plans.refresh import catch_up
from wardstar.session import scratch_path
from wardstar.sources import publish
from wardstar.sources.tables import read_sources

LOADED = date(2023, 1, 1)
DAYS = [date(2023, 6, 1), date(2024, 1, 1), date(2024, 9, 15)]
FEEDS = ("patient_updates", "provider_updates")


def specialty_at(provider, changes, moment):
    """Specialty of a provider at ``moment``: (known, id), from a first row or none and ordered changes."""
    versions = [] if provider is None else [(date.min, provider["specialty_id"], provider["department_id"])]
    for c in changes:
        values = (c["specialty_id"], c["department_id"])
        if not versions or versions[-1][1:] != values:
            if versions and versions[-1][0] == c["updated_date"]:
                versions.pop()  # replaced on the day it began
            versions.append((c["updated_date"], *values))
    began = [v for v in versions if datetime.combine(v[0], time()) <= moment] or versions[:1]
    return began[-1][1] if began else None


def expected(t):
    """For each encounter that can be loaded: the first day, its claims, and its previous discharge."""
    ids = {n: {r[f"{k}_id"] for r in t[n]} for n, k in (("patients", "patient"), ("specialties", "specialty"), ("departments", "department"))}
    providers = {r["provider_id"]: r for r in t["providers"]}
    last = DAYS[-1]
    stays = {}
    for e in t["encounters"]:
        if e["updated_date"] < last and e["encounter_type"] == "Inpatient" and e["discharge_date"]:
            stays.setdefault(e["patient_id"], []).append(e)
    claims = {}
    for c in t["billing"]:
        if c["claim_date"] is None or c["claim_date"] <= last:
            claims.setdefault(c["encounter_id"], []).append(c)
    out = {}
    for day in [LOADED, *DAYS]:
        moves = {}
        for c in {c["change_id"]: c for c in t["provider_updates"]}.values():
            if day > LOADED and c["updated_date"] < day:
                moves.setdefault(c["provider_id"], []).append(c)
        new = {c["patient_id"] for c in t["patient_updates"] if day > LOADED and c["updated_date"] < day}
        for e in t["encounters"]:
            if e["encounter_id"] in out or e["updated_date"] >= day or None in (e["encounter_date"], e["encounter_type"]):
                continue
            changes = sorted(moves.get(e["provider_id"], []), key=lambda c: c["change_id"])
            specialty = specialty_at(providers.get(e["provider_id"]), changes, e["encounter_date"])
            if e["patient_id"] in ids["patients"] | new and specialty in ids["specialties"] and e["department_id"] in ids["departments"]:
                own = claims.get(e["encounter_id"], [])
                stay = e in stays.get(e["patient_id"], [])
                before = [s["discharge_date"] for s in stays[e["patient_id"]] if s["discharge_date"] < e["encounter_date"]] if stay else []
                previous = max(before, default=None)
                again = previous is not None and (e["encounter_date"].date() - previous.date()).days <= 30
                amounts = (sum(c[a] or 0 for c in own) for a in ("claim_amount", "allowed_amount"))
                out[e["encounter_id"]] = (day, *amounts, len(own), previous, again)
    return out


def test_series_equals_what_was_known_on_each_day(spark, sf0001):
    src = read_sources(spark, sf0001)
    src |= {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in FEEDS}
    root = scratch_path(spark, "series")
    older = {
        **src,
        "encounters": src["encounters"].where(F.col("updated_date") < F.lit(LOADED)),
        "billing": src["billing"].where(F.col("claim_date") <= F.lit(LOADED)),
    }
    warehouse_full_load(spark, older, root, as_of=LOADED.isoformat())
    catch_up(spark, src, root, LOADED, DAYS[:1])
    fact = catch_up(spark, src, root, LOADED, DAYS)  # goes on after the first day
    columns = ["load_date", "total_claim_amount", "total_allowed_amount", "billing_count", "previous_discharge_date", "is_readmission"]
    rows = fact.select("encounter_id", *columns).collect()
    want = expected({n: [r.asDict() for r in df.collect()] for n, df in src.items()})
    assert len(rows) == len(want) == len({r[0] for r in rows})
    assert {r[0]: tuple(r)[1:] for r in rows} == want
    assert len({r["load_date"] for r in rows}) == 4

    run = publish.current_run(spark, root)
    assert rows_of(catch_up(spark, src, root, LOADED, DAYS)) == rows_of(fact)
    assert publish.current_run(spark, root) == run  # nothing was left to do
    orphans = publish.read_published(spark, root, "bridge_encounter_diagnoses").join(fact, "encounter_id", "left_anti")
    assert orphans.count() == 0
