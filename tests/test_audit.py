"""Audit jobs: dense delete-log ids, stamping new rows, newest-wins merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitlane.operators import audit
from pitlane.operators.silver import SILVER_RESULT_COLUMNS
from pitlane.sources.raw import read_raw

from rawtables import result, write_raw


def test_sequence_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).alias("a"), (F.col("id") % 3).alias("b")
    )
    got = audit.with_sequence(df, ["a", "b"], "seq", start=100).collect()
    ordered = sorted(got, key=lambda r: (r.a, r.b))
    assert [r.seq for r in ordered] == list(range(101, 5101))


def test_delete_log_continues_after_existing_ids(spark, sf0001):
    previous = read_raw(spark, sf0001, "results")
    current = previous.where(F.col("resultId") % 10 != 0)
    existing = spark.createDataFrame([(41,)], "logId bigint")
    log = audit.log_deleted_results(previous, current, existing_log=existing).collect()
    gone = sorted({(r.resultId, r.raceId, r.driverId) for r in previous.collect() if r.resultId % 10 == 0})
    assert [(r.resultId, r.raceId, r.driverId) for r in sorted(log, key=lambda r: r.logId)] == gone
    assert [r.logId for r in sorted(log, key=lambda r: r.logId)] == list(range(42, 42 + len(gone)))


def test_stamp_appends_only_unseen_ids(spark):
    t0 = dt.datetime(2025, 1, 1)
    folder = write_raw(spark, {"results": [
        {**result(1, 1, 1, 1, "1"), "ingested_at": t0},
        {**result(2, 1, 2, 1, "2"), "ingested_at": t0},
    ]})
    store = read_raw(spark, folder, "results")
    incoming_folder = write_raw(spark, {"results": [
        result(2, 1, 2, 1, "3"),          # known id: skipped even though it differs
        result(3, 1, 3, 1, "4"),
        result(3, 1, 3, 1, "4"),          # exact repeat: added once
        result(4, 1, 4, 1, "5"),
        result(4, 1, 4, 1, "6"),          # two differing rows of one new id: both added
    ]})
    incoming = read_raw(spark, incoming_folder, "results")
    batch = dt.datetime(2025, 10, 1)
    out = audit.append_new_results(store, incoming, batch).collect()
    assert sorted(r.resultId for r in out) == [1, 2, 3, 4, 4]
    assert {r.ingested_at for r in out if r.resultId in (3, 4)} == {batch}
    assert {r.ingested_at for r in out if r.resultId in (1, 2)} == {t0}


def test_upsert_newest_wins_and_is_idempotent(spark):
    old, new, newer = dt.datetime(2025, 1, 1), dt.datetime(2025, 5, 1), dt.datetime(2025, 7, 1)
    base = write_raw(spark, {"results": [
        {**result(1, 1, 1, 1, "1", points="10"), "ingested_at": newer},
        {**result(2, 1, 2, 1, "2", points="8"), "ingested_at": old},
    ]})
    target = audit.typed_results_with_delivery(read_raw(spark, base, "results"))
    late = write_raw(spark, {"results": [
        {**result(1, 1, 1, 1, "1", points="99"), "ingested_at": new},   # older than the target row
        {**result(2, 1, 2, 1, "2", points="9"), "ingested_at": new},
        {**result(3, 1, 3, 1, "3", points="1"), "ingested_at": new},
    ]})
    deliveries = read_raw(spark, late, "results")
    once = audit.upsert_results(target, deliveries)
    twice = audit.upsert_results(once, deliveries)
    rows = {r.result_id: r.points for r in once.collect()}
    assert rows == {1: 10.0, 2: 9.0, 3: 1.0}
    assert sorted(map(tuple, once.select(*SILVER_RESULT_COLUMNS).collect())) == sorted(
        map(tuple, twice.select(*SILVER_RESULT_COLUMNS).collect())
    )


def test_delete_log_appends_and_continues_ids(spark, sf0001, scratch_dir):
    previous = read_raw(spark, sf0001, "results")
    log_path = f"{scratch_dir}/delete_log"
    first = audit.append_delete_log(spark, log_path, previous, previous.where(F.col("resultId") % 20 != 0))
    n = first.count()
    second = audit.append_delete_log(spark, log_path, previous, previous.where(F.col("resultId") % 30 != 0))
    assert sorted(r.logId for r in second.collect())[0] == n + 1
    assert spark.read.parquet(log_path).count() == n + second.count()


def test_results_store_append_skips_known_ids(spark, sf0001, scratch_dir):
    results = read_raw(spark, sf0001, "results")
    store_path = f"{scratch_dir}/store"
    results.where(F.col("resultId") % 2 == 0).write.parquet(store_path)
    added = audit.append_results_batch(spark, store_path, results)
    again = audit.append_results_batch(spark, store_path, results)
    store = spark.read.parquet(store_path)
    assert again == 0
    assert store.select("resultId").distinct().count() == results.select("resultId").distinct().count()
    assert added == store.where(F.col("ingested_at") == F.lit(audit.DEFAULT_BATCH_TS)).count()
