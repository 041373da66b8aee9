"""Stream state snapshots: compacting never changes what a reader returns,
for the whole state or for any batch bound a micro-batch reads with."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from wardstar.schemas import SOURCE_SCHEMAS
from wardstar.session import scratch_path
from wardstar.streaming import jobs as sj
from wardstar.streaming.state import BATCH, compact_state, read_state, write_batch

from tests.conftest import rows_of

D = decimal.Decimal


def _parts(spark, rows):
    return spark.createDataFrame(rows, sj._BILLING_PART)


# Billing parts per batch, with a repeated encounter across batches, a null
# encounter id and a zero-amount claim.
BATCHES = [
    [(1, D("10.00"), D("8.00"), 1), (2, D("5.50"), D("5.00"), 2)],
    [(1, D("2.25"), D("2.00"), 1), (None, D("1.00"), D("1.00"), 1)],
    [(3, D("0.00"), D("0.00"), 1), (2, D("4.50"), D("4.00"), 1)],
    [(1, D("1.00"), D("1.00"), 1), (4, D("7.00"), D("6.00"), 1)],
]


def _write_all(spark, root, batches):
    for batch_id, rows in enumerate(batches):
        write_batch(_parts(spark, rows), root, "billing_parts", batch_id)


def test_billing_reader_same_before_and_after_compaction(spark):
    root = scratch_path(spark, "state-test")
    _write_all(spark, root, BATCHES)
    before = rows_of(sj.read_billing_stream_rollup(spark, root))
    bounded_before = {b: rows_of(read_state(spark, root, "billing_parts", sj._BILLING_PART, below=b)
                                 .groupBy("encounter_id").agg(F.sum("claims"))) for b in range(1, 5)}

    sj.compact_billing_stream_rollup(spark, root, through=1)
    assert rows_of(sj.read_billing_stream_rollup(spark, root)) == before
    sj.compact_billing_stream_rollup(spark, root, through=2)
    assert rows_of(sj.read_billing_stream_rollup(spark, root)) == before
    for b, expected in bounded_before.items():
        bounded = read_state(spark, root, "billing_parts", sj._BILLING_PART, below=b)
        assert rows_of(bounded.groupBy("encounter_id").agg(F.sum("claims"))) == expected

    totals = {r["encounter_id"]: r for r in sj.read_billing_stream_rollup(spark, root).collect()}
    assert totals[1]["total_claim_amount"] == D("13.25") and totals[1]["billing_count"] == 3
    assert totals[2]["total_allowed_amount"] == D("9.00") and totals[2]["billing_count"] == 3
    assert totals[None]["billing_count"] == 1 and totals[3]["total_claim_amount"] == D("0.00")


def test_snapshot_replaces_folded_batches_and_later_batches_add(spark):
    root = scratch_path(spark, "state-test")
    _write_all(spark, root, BATCHES[:2])
    compact_state(spark, root, "billing_parts", sj._BILLING_PART, 1)
    # The snapshot keeps the rows as written, one per original row.
    assert read_state(spark, root, "billing_parts", sj._BILLING_PART).count() == 4
    write_batch(_parts(spark, BATCHES[2]), root, "billing_parts", 2)
    # A second attempt of batch 2 (a replay) holds the same rows; one counts.
    write_batch(_parts(spark, BATCHES[2]), root, "billing_parts", 2)
    rows = read_state(spark, root, "billing_parts", sj._BILLING_PART)
    assert rows.count() == 6
    assert sorted(r[BATCH] for r in rows.collect()) == [0, 0, 1, 1, 2, 2]


def test_latest_row_fold_keeps_reader_of_replaced_rows(spark):
    root = scratch_path(spark, "state-test")
    alert = sj._ALERT
    # Assessments of stays of two patients over three batches; stay 11 is
    # reassessed (withdrawn) in batch 2.
    batches = [
        [(10, 1, None, None, False), (11, 1, None, 20, True)],
        [(20, 2, None, 5, True)],
        [(10, 1, None, None, False), (11, 1, None, None, False), (12, 1, None, 3, True)],
    ]
    for batch_id, rows in enumerate(batches):
        write_batch(spark.createDataFrame(rows, alert), root, "alerts", batch_id)
    before = rows_of(sj.read_readmission_stream_alerts(spark, root))
    compact_state(spark, root, "alerts", alert, 1,
                  fold=lambda rows: sj.latest_per_key(rows, ["encounter_id"]))
    assert rows_of(sj.read_readmission_stream_alerts(spark, root)) == before
    assert [r[0] for r in before] == [12, 20]


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _unbroadcast(spark, read):
    """The executed plan of ``read()`` when no table counts as small."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return _plan(read())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_of_a_batch_are_not_gathered_in_one_task(spark):
    root = scratch_path(spark, "state-test")
    rows = [("2024-01", "Surgery", "ER", n, 1) for n in range(20)]
    write_batch(spark.createDataFrame(rows, sj._COUNT_PART), root, "count_parts", 0)
    assert "SortMergeJoin" not in _unbroadcast(spark, lambda: sj.read_encounter_stream_monthly_counts(spark, root))


def test_billing_state_is_not_gathered_by_batch(spark):
    root = scratch_path(spark, "state-test")
    _write_all(spark, root, BATCHES)
    assert "SortMergeJoin" not in _unbroadcast(spark, lambda: sj.read_billing_stream_rollup(spark, root))


def test_claims_of_a_batch_are_totalled_by_several_tasks(spark):
    """However few the claims are; made up for the test."""
    root = scratch_path(spark, "billing-stream-test")
    encounters = spark.range(1, 41).withColumnRenamed("id", "encounter_id")
    claims = encounters.select(
        *[F.col("encounter_id").cast(f.dataType).alias(f.name) if f.name in ("billing_id", "encounter_id")
          else F.lit(None).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS["billing"]])
    claims.write.parquet(f"{root}/landing")
    sj.start_billing_stream_rollup(
        spark, f"{root}/landing", encounters.where("encounter_id > 1"), f"{root}/state", f"{root}/checkpoint").awaitTermination()
    parts = read_state(spark, f"{root}/state", "billing_parts", sj._BILLING_PART)
    written = spark.read.parquet(f"{root}/state/billing_parts").select(F.input_file_name())
    assert written.distinct().count() > 1
    assert [r[0] for r in rows_of(parts.select("encounter_id"))] == list(range(2, 41))
    assert [r["encounter_id"] for r in sj.read_unmatched_claims(spark, f"{root}/state").collect()] == [1]
