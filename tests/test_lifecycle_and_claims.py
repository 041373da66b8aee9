"""Retirements, merged patients, claim feeds, the census by provider version and
episode costs, against plain Python over small invented rows."""

from __future__ import annotations

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from wardstar.operators import incremental as inc
from wardstar.operators.dimensions import dim_patient, dim_provider
from wardstar.operators.lifecycle import merged_patient_readmissions, patient_lifecycle, provider_lifecycle
from wardstar.operators.readmission import previous_discharge, readmission_episodes, readmission_flag
from wardstar.plans.reports import daily_inpatient_census, provider_version_census, readmission_episode_cost
from wardstar.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS

D = decimal.Decimal
START = dt.date(2023, 1, 1)


def _table(spark, name, rows):
    return spark.createDataFrame(rows, FEED_SCHEMAS.get(name) or SOURCE_SCHEMAS[name])


def _replay(start, events):
    """Versions [values, start, end] of one entity from its ordered events."""
    versions = [[start, START, None]] if start else []
    for when, _, _, values in sorted(events, key=lambda e: e[:3]):
        live = versions and versions[-1][2] is None
        if values is None:
            if live:
                versions[-1][2] = when
        elif not live or versions[-1][0] != values:
            if live:
                versions[-1][2] = when
            versions.append([values, when, None])
    return versions


def test_patient_versions_end_with_retirements(spark):
    rng = random.Random(5)
    patients = [(i, n, "L", None, "F", None, START) for i, n in enumerate(["a", "b", None, "a", "b", "a"])]
    changes, ends = [], []
    for change_id in range(60):
        day = START + dt.timedelta(days=rng.randrange(1, 9))
        changes.append((change_id, rng.randrange(9), rng.choice(["a", "b", None]), "L", None, "F", None, day))
    for change_id in range(25):
        ends.append((change_id, rng.randrange(9), START + dt.timedelta(days=rng.randrange(1, 9)), None))

    expected = []
    for pid in range(9):
        events = [(c[7], 0, c[0], (c[2],)) for c in changes if c[1] == pid]
        events += [(e[2], 1, e[0], None) for e in ends if e[1] == pid]
        known = [(p[1],) for p in patients if p[0] == pid]
        expected += [(pid, v[0], s, e, e is None) for v, s, e in _replay(known[0] if known else None, events)]

    base = dim_patient(_table(spark, "patients", patients), START)
    out = patient_lifecycle(
        base,
        _table(spark, "patient_updates", changes + changes[:20]),
        _table(spark, "patient_retirements", ends + ends[:10]),
    )
    rows = out.select("patient_id", "first_name", "effective_start_date", "effective_end_date", "is_current",
                      "patient_key").collect()
    assert sorted((r[:5] for r in rows), key=str) == sorted(expected, key=str)
    keys = {r["patient_id"]: r["patient_key"] for r in base.collect()}
    assert len({r["patient_key"] for r in rows}) == len(rows)
    assert all(r["patient_key"] == keys[r["patient_id"]] for r in rows if r["effective_start_date"] == START)


def test_retired_provider_returns_with_unchanged_values(spark):
    provider = (7, "A", "B", "MD", 1, 1, START)
    specialties = _table(spark, "specialties", [(1, "Cardiology", "CAR")])
    departments = _table(spark, "departments", [(1, "North", 1, 10)])
    base = dim_provider(_table(spark, "providers", [provider]), specialties, departments, START)
    out = provider_lifecycle(
        base,
        _table(spark, "provider_updates", [(1, 7, "A", "B", "MD", 1, 1, dt.date(2023, 3, 1))]),
        _table(spark, "provider_retirements", [(1, 7, dt.date(2023, 2, 1)), (2, 7, dt.date(2023, 2, 5))]),
        specialties, departments,
    )
    spans = sorted(out.select("effective_start_date", "effective_end_date", "is_current").collect())
    assert [tuple(r) for r in spans] == [
        (START, dt.date(2023, 2, 1), False), (dt.date(2023, 3, 1), None, True)]


def _stays(rng, n, patients=8):
    rows = []
    for i in range(n):
        start = dt.datetime(2023, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 200))
        end = rng.choice([None, start + dt.timedelta(hours=rng.randrange(1, 200))])
        rows.append((i, rng.choice([None, *range(patients)]), rng.choice([None, 1, 2, 3]),
                     rng.choice(["Inpatient", "Inpatient", "inpatient"]), start, end, rng.choice([1, 2, None]), START))
    return rows


def test_merged_patients_share_their_history(spark):
    stays = _stays(random.Random(2), 120)
    # A ring with a repeated row, a chain through an id without stays, a null.
    merges = [(1, 1), (1, 2), (2, 1), (1, 2), (5, 77), (77, 4), (3, None)]
    person = {1: 1, 2: 1, 5: 4, 4: 4}
    done = [s for s in stays if s[3] == "Inpatient" and s[5] and s[1] is not None]
    expected = {}
    for s in done:
        earlier = [o[5] for o in done if person.get(o[1], o[1]) == person.get(s[1], s[1]) and o[5] < s[4]]
        last = max(earlier, default=None)
        days = (s[4].date() - last.date()).days if last else None
        expected[s[0]] = (s[1], person.get(s[1], s[1]), last, days, days is not None and days <= 30)

    enc = _table(spark, "encounters", stays)
    retired = _table(spark, "patient_retirements", [(i, a, START, b) for i, (a, b) in enumerate(merges)])
    rows = merged_patient_readmissions(enc, retired).collect()
    assert {r[0]: tuple(r[1:6]) for r in rows} == expected and len(rows) == len(expected)
    flagged = {r[0] for r in readmission_flag(enc).where("is_readmission").collect()}
    assert {r[0] for r in rows if r["was_hidden"]} == {i for i, v in expected.items() if v[4]} - flagged
    assert any(r["was_hidden"] for r in rows)


def test_claim_feed_equals_applying_rows_in_order(spark):
    rng = random.Random(3)
    claims = {i: (rng.randrange(6), D(i), D(1), None, "Paid") for i in range(20)}
    feed = [(c, rng.randrange(25), rng.choice([None, *range(6)]), rng.choice([None, D(c)]), D(c), None, "Denied",
             rng.random() < 0.3, START) for c in range(60)]
    source = _table(spark, "billing", [(i, *v) for i, v in claims.items()]).withColumn("is_void", F.lit(False))
    updates = _table(spark, "claim_updates", feed + feed[:15])
    for change in feed:
        claims.pop(change[1], None)
        if not change[7]:
            claims[change[1]] = change[2:7]

    once = inc.apply_claim_updates(source, updates)
    for result in (once, inc.apply_claim_updates(once, updates)):
        live = result.where(~F.col("is_void")).drop("is_void").collect()
        assert {r[0]: tuple(r[1:]) for r in live} == claims and len(live) == len(claims)
    # A claim that moved touches the encounter it left as well.
    move = _table(spark, "claim_updates", [(1, 0, 99, D(1), D(1), None, None, False, START)])
    left = source.where("billing_id = 0").first()["encounter_id"]
    touched = inc.rebilled_encounters(source, inc.apply_claim_updates(source, move), move)
    assert {r[0] for r in touched.collect()} == {left, 99}


def _providers(spark):
    specialties = _table(spark, "specialties", [(1, "Cardiology", "CAR"), (2, "Renal", "REN")])
    departments = _table(spark, "departments", [(1, "North", 1, 10), (2, "South", 1, 1)])
    base = dim_provider(
        _table(spark, "providers", [(1, "A", "B", "MD", 1, 1, START), (2, "C", "D", "MD", 2, 1, START)]),
        specialties, departments, START)
    moves = _table(spark, "provider_updates", [(1, 1, "A", "B", "MD", 2, 1, dt.date(2023, 4, 1))])
    return inc.scd2_provider(base, moves, specialties, departments), departments


def _specialty(stay):
    """Specialty of the stay's provider at admission: provider 1 moves in April."""
    if stay[2] == 1:
        return 1 if stay[4] < dt.datetime(2023, 4, 1) else 2
    return 2 if stay[2] == 2 else None


def test_version_census_adds_up_to_the_department_census(spark):
    stays = _stays(random.Random(4), 150)
    versions, departments = _providers(spark)
    enc = _table(spark, "encounters", stays)
    expected = {}
    for s in stays:
        if s[3] == "Inpatient" and s[5] and s[1] is not None and s[6]:
            day = s[4].date() + dt.timedelta(days=1)
            while day <= s[5].date():
                key = (s[6], day, s[2] if s[2] in (1, 2) else None, _specialty(s))
                expected[key] = expected.get(key, 0) + 1
                day += dt.timedelta(days=1)
    parts = provider_version_census(enc, versions)
    rows = parts.collect()
    assert {(r[0], r[1], r[2], r["specialty_id"]): r["census"] for r in rows} == expected
    assert len(rows) == len(expected)
    total = {tuple(r) for r in parts.groupBy("department_id", "census_date").agg(F.sum("census")).collect()}
    whole = daily_inpatient_census(enc, departments).select("department_id", "census_date", "census")
    assert total == {tuple(r) for r in whole.collect()}


def test_episode_cost_per_specialty_of_the_first_stay(spark):
    stays = _stays(random.Random(6), 150)
    versions, _ = _providers(spark)
    enc = _table(spark, "encounters", stays)
    bills = [(i, i % 130, D("9.00"), D(i % 7) - 2, None, None) for i in range(300)]
    paid = {}
    for b in bills:
        paid[b[1]] = paid.get(b[1], D(0)) + b[3]
    placed = readmission_episodes(enc).collect()
    first = {r["episode_id"]: r["encounter_id"] for r in placed if r["position"] == 1}
    expected = {}
    for r in placed:
        row = expected.setdefault(_specialty(stays[first[r["episode_id"]]]), [0, 0, D(0), D(0)])
        later = r["position"] > 1
        row[later] += 1
        row[2 + later] += paid.get(r["encounter_id"], D(0))
    rows = readmission_episode_cost(enc, _table(spark, "billing", bills), versions).collect()
    assert {r[0]: list(r[1:]) for r in rows} == expected
    assert sum(r["episodes"] + r["readmissions"] for r in rows) == previous_discharge(enc).count()
