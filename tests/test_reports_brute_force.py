"""Business questions, the fact and the risk model against plain loops."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wardstar import jobs
from wardstar.functions.dates import completed_years
from wardstar.operators.readmission import readmission_episodes
from wardstar.schemas import SOURCE_SCHEMAS


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    cache = {}

    def rows(name):
        if name not in cache:
            cache[name] = [r.asDict() for r in spark.read.parquet(f"{sf0001}/{name}.parquet").collect()]
        return cache[name]

    return rows


def specialty_of_provider(tables):
    names = {s["specialty_id"]: s["specialty_name"] for s in tables("specialties")}
    return {p["provider_id"]: names[p["specialty_id"]] for p in tables("providers") if p["specialty_id"] in names}


def month(day):
    return None if day is None else f"{day:%Y-%m}"


def test_monthly_encounters(spark, sf0001, tables):
    specialty, total, patients = specialty_of_provider(tables), Counter(), defaultdict(set)
    for e in tables("encounters"):
        if e["provider_id"] in specialty:
            key = month(e["encounter_date"]), specialty[e["provider_id"]], e["encounter_type"]
            total[key] += 1
            patients[key] |= {e["patient_id"]} - {None}
    got = jobs.monthly_encounters_normalized(spark, sf0001).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (n, len(patients[k])) for k, n in total.items()}


def test_code_pairs(spark, sf0001, tables):
    dx = {d["diagnosis_id"]: d["icd10_code"] for d in tables("diagnoses")}
    px = {p["procedure_id"]: p["cpt_code"] for p in tables("procedures")}
    performed, pairs = defaultdict(list), Counter()
    for link in tables("encounter_procedures"):
        if link["procedure_id"] in px and link["encounter_id"] is not None:
            performed[link["encounter_id"]].append(px[link["procedure_id"]])
    for link in tables("encounter_diagnoses"):
        if link["diagnosis_id"] in dx:
            pairs.update((dx[link["diagnosis_id"]], code) for code in performed[link["encounter_id"]])
    got = jobs.code_pairs_normalized(spark, sf0001).collect()
    assert got and all(pairs[tuple(r)[:2]] == r[2] for r in got)
    assert sorted((r[2] for r in got), reverse=True) == sorted(pairs.values(), reverse=True)[: len(got)]


def test_revenue(spark, sf0001, tables):
    specialty, allowed = specialty_of_provider(tables), defaultdict(list)
    provider = {e["encounter_id"]: e["provider_id"] for e in tables("encounters")}
    for b in tables("billing"):
        name = specialty.get(provider.get(b["encounter_id"]), "-")
        if name != "-":
            allowed[month(b["claim_date"]), name].append(b["allowed_amount"])
    expected = {k: sum(x for x in v if x is not None) if any(x is not None for x in v) else None for k, v in allowed.items()}
    assert {tuple(r)[:2]: r[2] for r in jobs.revenue_normalized(spark, sf0001).collect()} == expected


def test_fact_holds_its_parts(spark, sf0001):
    fact = {r["encounter_id"]: r.asDict() for r in jobs.fact_encounters(spark, sf0001).collect()}
    assert set(fact) == {r["encounter_id"] for r in jobs.dimension_key_lookup(spark, sf0001).collect()}
    for part in (jobs.encounter_attributes, jobs.encounter_code_counts, jobs.billing_rollup, jobs.readmission_flag):
        for r in part(spark, sf0001).collect():
            if r["encounter_id"] in fact:
                row = fact[r["encounter_id"]]
                assert {k: row[k] for k in r.asDict() if k in row} == {k: v for k, v in r.asDict().items() if k in row}


def test_stays_with_equal_discharge_are_apart_unless_referred_to(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    stay = lambda i, patient, start, end: (i, patient, 1, "Inpatient", day(start), day(end), 1, dt.date(2024, 1, 1))
    rows = [stay(1, 1, 0, 5), stay(2, 1, 1, 5), stay(3, 2, 0, 5), stay(4, 2, 1, 5), stay(5, 2, 9, 12)]
    got = readmission_episodes(spark.createDataFrame(rows, SOURCE_SCHEMAS["encounters"])).collect()
    assert {r["encounter_id"]: (r["episode_id"], r["episode_size"]) for r in got} == {
        1: (1, 1), 2: (2, 1), 3: (3, 3), 4: (3, 3), 5: (3, 3),
    }


def test_ages_after_the_day_are_negative(spark):
    born = [(dt.date(2022, 6, 1), 0), (dt.date(2023, 1, 1), 0), (dt.date(2023, 1, 2), -1), (dt.date(2024, 1, 1), -1), (dt.date(2000, 1, 2), 22)]
    rows = spark.createDataFrame(born, "born date, age int").select("age", completed_years(F.col("born"), dt.date(2023, 1, 1)).alias("got"))
    assert all(r["age"] == r["got"] for r in rows.collect())


def test_risk_scores_every_completed_stay_and_ranks_later_ones(spark, sf001):
    scored = {r["encounter_id"]: r for r in jobs.readmission_risk_model(spark, sf001).collect()}
    encounters = spark.read.parquet(f"{sf001}/encounters.parquet")
    done = encounters.where("encounter_type = 'Inpatient' and discharge_date is not null").select("encounter_id").collect()
    assert set(scored) == {r[0] for r in done}
    back = {r["encounter_id"]: r["is_readmission"] for r in jobs.readmission_flag(spark, sf001).collect()}
    later = sorted((r["risk"], back[i]) for i, r in scored.items() if not r["is_training"])
    positive = [n for n, (_, label) in enumerate(later) if label]
    wins = sum(positive) - len(positive) * (len(positive) - 1) / 2
    assert wins / (len(positive) * (len(later) - len(positive))) >= 0.6
