"""Key audit, extract comparison, two-axis versions and inpatient periods,
each against plain Python over small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from wardstar.operators.extract_changes import extract_changes
from wardstar.operators.key_audit import FOREIGN_KEYS, foreign_key_audit
from wardstar.operators.known_versions import known_provider_versions, restated_specialties
from wardstar.operators.periods import inpatient_periods, merge_intervals

START = dt.date(2024, 1, 1)


def test_every_foreign_key_counts_its_own_orphans(spark):
    rnd = random.Random(1)
    keys = {}
    for table, key in set(FOREIGN_KEYS.values()):
        keys[table, key] = {rnd.choice([rnd.randrange(1, 200), 32_768 * rnd.randrange(1, 4) + rnd.randrange(-1, 2)]) for _ in range(80)}
    rows = {}
    for table in {t for t, _ in FOREIGN_KEYS}:
        columns = [c for t, c in FOREIGN_KEYS if t == table]
        values = [[rnd.choice([None, rnd.randrange(1, 210), 32_768 * rnd.randrange(1, 5)]) for _ in columns] for _ in range(150)]
        rows[table] = [dict(zip(columns, v)) for v in values]
    own = sorted(keys["fact_encounters", "encounter_key"])
    rows["fact_encounters"] = [r | {"encounter_key": k} for r, k in zip(rows["fact_encounters"], own)]
    keys["fact_encounters", "encounter_key"] = {r["encounter_key"] for r in rows["fact_encounters"]}
    tables = {t: spark.createDataFrame([(k,) for k in ks], f"{key} long") for (t, key), ks in keys.items() if t != "fact_encounters"}
    for table, found in rows.items():
        tables[table] = spark.createDataFrame([tuple(r.values()) for r in found], ", ".join(f"{c} long" for c in found[0]))
    expected = {
        (t, c): sum(r[c] is not None and r[c] not in keys[parent] for r in rows[t]) for (t, c), parent in FOREIGN_KEYS.items()
    }
    assert len(expected) == 11 and min(expected.values()) > 0
    got = foreign_key_audit(tables)
    assert {(r["table_name"], r["column_name"]): r["violations"] for r in got.collect()} == expected


def test_changes_between_extracts(spark):
    rnd = random.Random(2)
    values = ["a", "A", "a ", "é", "é", None]
    old = {i: (rnd.choice(values), rnd.choice([1, 2, None])) for i in rnd.sample(range(5000), 700)}
    new = {i: row for i, row in old.items() if i % 50}
    new |= {i: (rnd.choice(values), rnd.choice([1, 2, None])) for i in rnd.sample(range(900), 90)}
    new |= {i: new[i][::-1] for i in []} | {9000: ("a", 1)}
    expected = {}
    for i in old.keys() | new.keys():
        if i not in old:
            expected[i] = ("inserted", None, *new[i])
        elif i not in new:
            expected[i] = ("deleted", None, None, None)
        elif old[i] != new[i]:
            names = [c for c, a, b in zip(("name", "size"), old[i], new[i]) if a != b]
            expected[i] = ("changed", ",".join(names), *new[i])
    schema = "id long, name string, size int"
    before, after = (spark.createDataFrame([(i, *row) for i, row in rows.items()], schema) for rows in (old, new))
    for range_ids in (1, 64, 100_000):
        found = {r["id"]: tuple(r)[1:] for r in extract_changes(before, after, "id", range_ids).collect()}
        assert found == expected
    swapped = {r["id"]: r["change"] for r in extract_changes(after, before, "id").collect()}
    names = {"inserted": "deleted", "deleted": "inserted", "changed": "changed"}
    assert swapped == {i: names[row[0]] for i, row in expected.items()}
    assert extract_changes(before, before, "id").count() == 0


def made_up_notices(rnd):
    notices, change = [], 0
    for _ in range(120):
        provider, day = rnd.randrange(12), START + dt.timedelta(rnd.randrange(300))
        notices.append((provider, rnd.randrange(1, 4), 1, day, day + dt.timedelta(rnd.choice([0, 0, 30, 90]))))
    rows = []
    for row in sorted(notices, key=lambda n: n[3]):  # a later change has a later or equal date
        change += 1
        rows += [(change, *row)] * rnd.choice([1, 1, 2])
    return rows


def test_versions_as_known_on_any_day(spark):
    rnd = random.Random(3)
    base = {p: rnd.randrange(1, 4) for p in range(9)}
    notices = made_up_notices(rnd)
    rnd.shuffle(notices)
    providers = spark.createDataFrame([(p, s, 1) for p, s in base.items()], "provider_id long, specialty_id long, department_id long")
    feed = spark.createDataFrame(
        notices, "change_id long, provider_id long, specialty_id long, department_id long, updated_date date, known_date date"
    )
    versions = known_provider_versions(providers, feed)
    rows = [r.asDict() for r in versions.collect()]

    def brute(provider, valid, known):
        held = [(c, s) for c, p, s, _, day, seen in notices if p == provider and day <= valid and seen <= known]
        return max(held)[1] if held else base.get(provider)

    for provider in range(12):
        for valid in (START + dt.timedelta(k) for k in range(0, 320, 7)):
            for known in (valid, valid + dt.timedelta(40), START + dt.timedelta(900)):
                hits = [
                    r["specialty_id"]
                    for r in rows
                    if r["provider_id"] == provider
                    and (r["valid_from"] or valid) <= valid
                    and (r["valid_to"] is None or valid < r["valid_to"])
                    and (r["known_from"] or known) <= known
                    and (r["known_to"] is None or known < r["known_to"])
                ]
                expected = brute(provider, valid, known)
                assert hits == ([] if expected is None else [expected])

    days = [(i, i % 12, dt.datetime.combine(START, dt.time(i % 24)) + dt.timedelta(rnd.randrange(320))) for i in range(400)]
    encounters = spark.createDataFrame(days, "encounter_id long, provider_id long, encounter_date timestamp_ntz")
    far = dt.date(2030, 1, 1)
    now = [(i, p, brute(p, at.date(), far)) for i, p, at in days]
    current = spark.createDataFrame(now, "encounter_id long, provider_id long, specialty_id long")
    found = {r["encounter_id"]: tuple(r)[2:] for r in restated_specialties(current, encounters, versions).collect()}
    then = {i: brute(p, at.date(), at.date()) for i, p, at in days}
    assert found == {i: (then[i], s, then[i] != s) for i, _, s in now}
    assert {True, False} == {r[2] for r in found.values()}


def brute_periods(stays):
    out = []
    for patient in {s[0] for s in stays}:
        merged = []
        for start, end in sorted(s[1:] for s in stays if s[0] == patient):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
                merged[-1][2] += 1
            else:
                merged.append([start, end, 1])
        for before, (start, end, n) in zip([None, *merged], merged):
            since = before and (start.date() - before[1].date()).days
            days = (end.date() - start.date()).days
            out.append((patient, start, end, n, days, before and before[1], before is not None and since <= 30))
    return sorted(out)


def test_periods_match_a_sweep_over_each_patient(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(900):
        start = dt.datetime(2024, 1, 1) + dt.timedelta(hours=6 * rnd.randrange(3000))
        end = start + dt.timedelta(hours=6 * rnd.choice([0, 1, 2, 5, 30, 200, -3]))
        rows.append((i, rnd.choice([1, 1, 1, *range(2, 40), None]), rnd.choice(["Inpatient"] * 5 + ["ER"]), start, rnd.choice([end] * 9 + [None])))
    schema = "encounter_id long, patient_id long, encounter_type string, encounter_date timestamp_ntz, discharge_date timestamp_ntz"
    encounters = spark.createDataFrame(rows, schema)
    stays = [(p, s, e) for _, p, kind, s, e in rows if p and kind == "Inpatient" and e and e >= s]
    found = inpatient_periods(encounters)
    assert sorted(map(tuple, found.collect())) == brute_periods(stays)
    assert sorted(map(tuple, inpatient_periods(encounters.orderBy("discharge_date")).collect())) == brute_periods(stays)
    assert merge_intervals(encounters.limit(0), "patient_id", "encounter_date", "discharge_date").count() == 0
