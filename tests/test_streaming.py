"""Results stream: restart from the checkpoint, late older deliveries, same final table."""

from __future__ import annotations

import datetime as dt
import tempfile

from pitlane.operators.silver import SILVER_RESULT_COLUMNS, silver_race_results
from pitlane.schemas import raw_schema
from pitlane.streaming import results_ingest

from rawtables import result


def _write_file(spark, folder, name, rows):
    schema = raw_schema("results")
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_stream_restart_and_late_rows(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    incoming, sink, checkpoint = f"{base}/incoming", f"{base}/sink", f"{base}/checkpoint"
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    first = [{**result(1, 1, 1, 1, "1", points="10"), "ingested_at": t2},
             {**result(2, 1, 2, 1, "2", points="8"), "ingested_at": t1}]
    second = [{**result(1, 1, 1, 1, "1", points="99"), "ingested_at": t1},   # late and older
              {**result(2, 1, 2, 1, "2", points="9"), "ingested_at": t2},
              {**result(3, 1, 3, 1, "3", points="1"), "ingested_at": None}]
    _write_file(spark, f"{incoming}", "part1", first)
    results_ingest.start_results_stream(spark, f"{incoming}/*", sink, checkpoint).awaitTermination()
    mid = {r.result_id: r.points for r in results_ingest.latest_snapshot(spark, sink).collect()}
    assert mid == {1: 10.0, 2: 8.0}
    # restart from the same checkpoint after more files arrived
    _write_file(spark, f"{incoming}", "part2", second)
    results_ingest.start_results_stream(spark, f"{incoming}/*", sink, checkpoint).awaitTermination()
    # a third start with nothing new must not change anything
    results_ingest.start_results_stream(spark, f"{incoming}/*", sink, checkpoint).awaitTermination()
    final = results_ingest.latest_snapshot(spark, sink).select(*SILVER_RESULT_COLUMNS)
    everything = spark.read.schema(raw_schema("results")).parquet(f"{incoming}/*")
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, silver_race_results(everything).collect()))
    assert {r.result_id: r.points for r in final.collect()} == {1: 10.0, 2: 9.0, 3: 1.0}


def test_a_batch_writes_its_own_size_and_merging_keeps_the_rows(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink, late, soon = f"{base}/sink", dt.datetime(2025, 6, 1), dt.datetime(2025, 1, 1)
    far = 5 * results_ingest.RANGE
    first = [{**result(k, 1, k, 1, str(k)), "ingested_at": late} for k in range(1, 40)] + [{**result(far, 2, 1, 1, "1"), "ingested_at": soon}]
    second = [{**result(3, 1, 3, 1, "3", points="7"), "ingested_at": late}, {**result(4, 1, 4, 1, "4", points="7"), "ingested_at": soon}]
    schema = raw_schema("results")

    def batch(rows, epoch):
        data = spark.createDataFrame([tuple(row.get(field.name) for field in schema.fields) for row in rows], schema)
        results_ingest.append_batch_to(sink)(data, epoch)

    def stored():
        return spark.read.parquet(sink).groupBy("epoch", "merged").count().collect()

    def current():
        return sorted(map(str, results_ingest.latest_snapshot(spark, sink).collect()))

    batch(first, 0)
    results_ingest.compact(spark, sink)
    batch(second, 1)
    batch(second, 1)  # replayed
    assert {(r.epoch, r.merged == "true"): r["count"] for r in stored()} == {(0, False): 40, (0, True): 40, (1, False): 2}
    points = {r.result_id: r.points for r in results_ingest.latest_snapshot(spark, sink).collect()}
    assert len(points) == 40 and points[3] == 7 and points[4] != 7
    before = current()
    results_ingest.compact(spark, sink)
    assert current() == before
    assert {(r.epoch, r.merged == "true"): r["count"] for r in stored()}[1, True] == 39  # the far range had nothing new
    results_ingest.compact(spark, sink)
    assert sum(r["count"] for r in stored()) == 40 + 40 + 2 + 39
