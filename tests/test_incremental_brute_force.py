"""Incremental operators against sequential Python replays on small rows
built here (made up for the test: names, record numbers and dates)."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

from pyspark.sql import functions as F

from wardstar.operators.dimensions import dim_patient
from wardstar.operators.incremental import (
    provider_as_of_lookup,
    scd2_patient,
)
from wardstar.operators.matching import patient_duplicate_clusters
from wardstar.operators.quality import scd2_integrity_audit
from wardstar.schemas import SOURCE_SCHEMAS

AS_OF = dt.date(2023, 1, 1)
TRACKED = ("first_name", "last_name", "date_of_birth", "gender", "mrn")


def make_patients(rnd, n=30):
    rows = []
    for pid in range(1, n + 1):
        rows.append((pid, rnd.choice(["Ann", "ann ", None]), rnd.choice(["Lee", "Kim"]),
                     rnd.choice([dt.date(1980, 2, 29), dt.date(2010, 6, 1), None]),
                     rnd.choice(["F", "M", None]), f"MRN{pid}", dt.date(2022, 6, 1)))
    return rows


def make_changes(rnd, patients, n=120):
    rows, cid, day = [], 1000, dt.date(2023, 1, 1)
    for _ in range(n):
        cid += rnd.randrange(1, 3)
        day += dt.timedelta(days=rnd.choice([0, 0, 1, 3]))  # later changes never have earlier dates
        pid = rnd.choice([p[0] for p in patients] + [99, 98])  # 98 and 99 are new patients
        base = next((p for p in patients if p[0] == pid), (pid, "New", "Person", None, "U", None, None))
        vals = list(base[1:6])
        if rnd.random() < 0.6:
            k = rnd.randrange(5)  # position 2 is the birth date
            vals[k] = rnd.choice([dt.date(1990, 1, 1), None]) if k == 2 else rnd.choice(["X", None, "Lee"])
        row = (cid, pid, *vals, day)
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)  # the same change sent twice
    return rows


def replay(patients, changes):
    """Sequential replay: versions as (patient_id, start, end, current, values)."""
    versions = {p[0]: [[AS_OF, None, True, tuple(p[1:6])]] for p in patients}
    seen = set()
    for c in sorted(changes, key=lambda r: r[0]):
        if c[0] in seen:
            continue
        seen.add(c[0])
        pid, vals, day = c[1], tuple(c[2:7]), c[7]
        cur = [v for v in versions.get(pid, []) if v[2]]
        if not cur:
            versions.setdefault(pid, []).append([day, None, True, vals])
        elif cur[0][3] != vals:
            cur[0][1], cur[0][2] = day, False
            versions[pid].append([day, None, True, vals])
    return sorted(((pid, v[0], v[1], v[2], v[3]) for pid, vs in versions.items() for v in vs), key=repr)


def test_scd2_patient_matches_sequential_replay(spark):
    rnd = random.Random(21)
    patients = make_patients(rnd)
    changes = make_changes(rnd, patients)
    pdf = spark.createDataFrame(patients, SOURCE_SCHEMAS["patients"])
    cdf = spark.createDataFrame(changes, SOURCE_SCHEMAS["patient_updates"])
    out = scd2_patient(dim_patient(pdf, AS_OF), cdf)
    got = sorted((
        (r["patient_id"], r["effective_start_date"], r["effective_end_date"], r["is_current"],
         tuple(r[c] for c in TRACKED))
        for r in out.collect()
    ), key=repr)
    assert got == replay(patients, changes)
    assert out.select("patient_key").distinct().count() == out.count()
    assert scd2_integrity_audit(out).count() == 0


def test_integrity_audit_finds_planted_problems(spark):
    d = dt.date
    rows = [
        (1, 1, d(2023, 1, 1), d(2023, 3, 1), False), (2, 1, d(2023, 2, 1), None, True),  # overlap
        (3, 2, d(2023, 1, 1), None, True), (4, 2, d(2023, 5, 1), None, True),  # two current + overlap
        (5, 3, d(2023, 4, 1), d(2023, 2, 1), False), (6, 3, d(2023, 4, 1), d(2023, 9, 1), True),
        (7, 4, d(2023, 1, 1), d(2023, 1, 1), False), (8, 4, d(2023, 1, 1), None, True),  # zero-length: fine
    ]
    df = spark.createDataFrame(rows, "patient_key long, patient_id long, effective_start_date date, "
                                     "effective_end_date date, is_current boolean")
    got = {(r["patient_id"], r["problem"]) for r in scd2_integrity_audit(df).collect()}
    assert got == {(1, "overlap"), (2, "current_count"), (2, "overlap"), (3, "inverted"),
                   (3, "current_closed")}


def test_provider_as_of_lookup_matches_brute_force(spark):
    d = dt.date
    versions = [
        (10, 1, 100, d(2023, 1, 1), d(2023, 6, 1)),
        (11, 1, 101, d(2023, 6, 1), d(2023, 6, 1)),  # zero-length: never picked
        (12, 1, 102, d(2023, 6, 1), None),
        (20, 2, 200, d(2023, 3, 1), None),
    ]
    vdf = spark.createDataFrame(versions, "provider_key long, provider_id long, specialty_id long, "
                                          "effective_start_date date, effective_end_date date")
    times = [dt.datetime(2022, 5, 1), dt.datetime(2023, 5, 31, 23), dt.datetime(2023, 6, 1),
             dt.datetime(2024, 1, 1), None]
    enc_rows = [(i, 5, pid, "ER", t, None, 1, d(2024, 1, 1))
                for i, (pid, t) in enumerate([(p, t) for p in (1, 2, 3, None) for t in times])]
    enc = spark.createDataFrame(enc_rows, SOURCE_SCHEMAS["encounters"])
    got = {r["encounter_id"]: r["specialty_id"] for r in provider_as_of_lookup(enc, vdf).collect()}
    expected = {}
    for i, _, pid, _, t, *_ in enc_rows:
        if pid is None or t is None:
            continue
        live = [v for v in versions if v[1] == pid and (v[4] is None or v[4] > v[3])]
        if not live:
            continue
        first = min(v[3] for v in live)
        for v in live:
            starts_ok = v[3] == first or dt.datetime.combine(v[3], dt.time()) <= t
            ends_ok = v[4] is None or t < dt.datetime.combine(v[4], dt.time())
            if starts_ok and ends_ok:
                expected[i] = v[2]
    assert got == expected


def test_duplicate_clusters_match_union_find(spark):
    # Made-up records: composed and decomposed accents, blanks, case, shared
    # record numbers and repeated names with the same birth date.
    e_acute = "José"
    e_decomposed = unicodedata.normalize("NFD", e_acute)
    b = dt.date(1970, 1, 1)
    rows = [
        (1, e_acute, "Diaz", b, "M", "A1", None),
        (2, e_decomposed + " ", "DIAZ", b, "M", "B2", None),
        (3, "Ann", "Lee", None, "F", " a1", None),
        (4, "Ann", "Lee", None, "F", None, None),
        (5, "Ann", "Lee", dt.date(1990, 5, 5), "F", None, None),
        (6, "ann", "lee ", dt.date(1990, 5, 5), "F", "C3", None),
        (7, None, None, None, None, "c3", None),
        (8, "Solo", "Person", b, "U", "Z9", None),
    ]
    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["patients"])
    got = {r["patient_id"]: (r["cluster_id"], r["cluster_size"]) for r in patient_duplicate_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 3), 6: (5, 3), 7: (5, 3)}


def test_changed_rows_keep_copies_and_skip_nulls(spark):
    from wardstar.operators.incremental import changed_encounters

    d = dt.date
    rows = [
        (1, 1, 1, "ER", dt.datetime(2025, 1, 1, 0, 0), None, 1, d(2024, 1, 1)),
        (2, 1, 1, "ER", dt.datetime(2024, 12, 31, 23, 59), None, 1, d(2024, 1, 1)),
        (3, 1, 1, "ER", None, None, 1, d(2025, 1, 1)),
        (4, 1, 1, "ER", None, None, 1, d(2024, 12, 31)),
    ]
    enc = spark.createDataFrame(rows, SOURCE_SCHEMAS["encounters"])
    got = {r["encounter_id"] for r in changed_encounters(enc, "2025-01-01").collect()}
    assert got == {1, 3}
    assert changed_encounters(enc, "2025-01-01").where(F.col("encounter_id") == 4).count() == 0


def test_type1_overwrite_takes_latest_change(spark):
    rnd = random.Random(33)
    patients = make_patients(rnd, 12)
    changes = make_changes(rnd, patients, 40)
    pdf = spark.createDataFrame(patients, SOURCE_SCHEMAS["patients"])
    cdf = spark.createDataFrame(changes, SOURCE_SCHEMAS["patient_updates"])
    from wardstar.operators.incremental import patient_type1_overwrite

    base = dim_patient(pdf, AS_OF)
    out = patient_type1_overwrite(pdf, cdf, base, AS_OF, dt.date(2025, 7, 1))
    got = {r["patient_id"]: (tuple(r[c] for c in TRACKED), r["effective_start_date"], r["patient_key"])
           for r in out.collect()}
    keys = {r["patient_id"]: r["patient_key"] for r in base.collect()}
    expected_ids = {p[0] for p in patients} | {c[1] for c in changes}
    assert set(got) == expected_ids
    for pid in expected_ids:
        mine = [c for c in changes if c[1] == pid]
        if mine:
            latest = max(mine, key=lambda c: c[0])
            assert got[pid][0] == tuple(latest[2:7])
        else:
            base_row = next(p for p in patients if p[0] == pid)
            assert got[pid][0] == tuple(base_row[1:6])
        if pid in keys:
            assert got[pid][1] == AS_OF and got[pid][2] == keys[pid]
        else:
            assert got[pid][1] == min(c[7] for c in mine)
    assert len({v[2] for v in got.values()}) == len(got)


def test_encounter_type_seed_is_idempotent_and_keeps_keys(spark):
    from wardstar.operators.dimensions import dim_encounter_type
    from wardstar.operators.incremental import encounter_type_seed

    d = dt.date(2024, 1, 1)
    enc = spark.createDataFrame(
        [(i, 1, 1, t, dt.datetime(2024, 1, 1), None, 1, d)
         for i, t in enumerate(["Inpatient", "inpatient", "ER ", "ER", None, "Outpatient"])],
        SOURCE_SCHEMAS["encounters"],
    )
    dim = dim_encounter_type(enc)
    once = encounter_type_seed(dim)
    twice = encounter_type_seed(once.select("encounter_type_key", "encounter_type_name"))
    rows_once = sorted(once.collect(), key=repr)
    assert rows_once == sorted(twice.collect(), key=repr)
    got = {r["encounter_type_name"]: (r["encounter_type_key"], r["encounter_type_category"]) for r in rows_once}
    before = {r["encounter_type_name"]: r["encounter_type_key"] for r in dim.collect()}
    assert all(got[n][0] == k for n, k in before.items())
    assert got["Inpatient"][1] == "Acute" and got["inpatient"][1] is None and got["ER "][1] is None
    assert got["Telemedicine"][1] == "Virtual" and got["Observation"][1] == "Acute"
    assert len({v[0] for v in got.values()}) == len(got) == 7
