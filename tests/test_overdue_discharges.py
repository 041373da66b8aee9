"""Alerts for open stays against a plain computation, for events in any order."""

from __future__ import annotations

import datetime as dt
import random

from wardstar.session import scratch_path
from wardstar.streaming.overdue import (
    EVENT_SCHEMA,
    compact_overdue_discharge_alerts,
    read_overdue_discharge_alerts,
    start_overdue_discharge_alerts,
)

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2024, 1, 1)


def _expected(events):
    events = [e for e in events if None not in (e[0], e[2])]
    now = max(e[2] for e in events)
    out = set()
    for stay in {e[0] for e in events}:
        at = {e[1]: e[2] for e in events if e[0] == stay}
        if "admission" in at:
            due, left = at["admission"] + 720 * HOUR, at.get("discharge")
            if due <= now and (left is None or left > due):
                out.add((stay, due, left))
    return out


def test_findings_follow_every_batch(spark):
    rng = random.Random(4)
    events = [(None, "admission", START), (1, "admission", None), (50, "discharge", START)]
    for stay in range(30):
        admitted = START + rng.randrange(0, 2000) * HOUR
        events.append((stay, "admission", admitted))
        if rng.random() < 0.7:
            # Some leave exactly when they are due, some an hour later.
            events.append((stay, "discharge", admitted + rng.choice([5, 720, 721, 1500]) * HOUR))
    events.append((99, "admission", max(e[2] for e in events if e[2]) - 720 * HOUR))  # due at the latest event
    rng.shuffle(events)
    root = scratch_path(spark, "overdue-test")
    seen = []
    changes = 0
    for part in (events[:12], events[12:30], events[30:], events[:3]):
        before = _expected(seen) if seen else set()
        seen += part
        spark.createDataFrame(part, EVENT_SCHEMA).repartition(2).write.mode("append").parquet(f"{root}/landing")
        query = start_overdue_discharge_alerts(spark, f"{root}/landing", f"{root}/state", f"{root}/cp", files_per_batch=1)
        query.awaitTermination()
        found = [tuple(r) for r in read_overdue_discharge_alerts(spark, f"{root}/state").collect()]
        assert len(found) == len(set(found)) and set(found) == _expected(seen)
        changes += set(found) != before
        if len(seen) == 30:
            compact_overdue_discharge_alerts(spark, f"{root}/state", query.lastProgress["batchId"])
            assert {tuple(r) for r in read_overdue_discharge_alerts(spark, f"{root}/state").collect()} == set(found)
    assert changes >= 3
