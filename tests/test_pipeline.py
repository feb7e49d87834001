"""Pipeline writes: full refresh, reruns, strict-cast failure, layout, JSON export."""

from __future__ import annotations

import json
import tempfile
import threading
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from pitlane.plans import pipeline, publish
from pitlane.sources.raw import read_raw

from rawtables import driver, race, result, team, write_raw


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_twice_gives_the_same_tables(spark, sf0001):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _rows(pipeline.warehouse_refresh(spark, sf0001, target))
    season_a = _rows(spark.read.parquet(f"{target}/gold/gold_driver_season_stats"))
    second = _rows(pipeline.warehouse_refresh(spark, sf0001, target))
    season_b = _rows(spark.read.parquet(f"{target}/gold/gold_driver_season_stats"))
    assert first == second and season_a == season_b
    layers = {r[0] for r in first}
    assert layers == {"bronze", "silver", "gold"}
    bronze = {r[1]: r[2] for r in first if r[0] == "bronze"}
    assert bronze["results"] == read_raw(spark, sf0001, "results").count()
    # race results detail is partitioned by season
    assert any(p.name.startswith("season=") for p in Path(f"{target}/gold/gold_race_results_detail").iterdir())


def test_strict_cast_failure_leaves_tables_untouched(spark):
    good = write_raw(spark, {"races": [race(1, 2024, 1)], "drivers": [driver(1, "A", "B")]})
    silver = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pipeline.build_silver(spark, good, silver)
    before = _rows(spark.read.parquet(f"{silver}/silver_races"))
    # made up for the test: a season that does not parse
    bad = write_raw(spark, {"races": [race(1, "20x4", 1)], "drivers": [driver(2, "C", "D")]})
    with pytest.raises(pipeline.StrictCastError):
        pipeline.build_silver(spark, bad, silver)
    assert _rows(spark.read.parquet(f"{silver}/silver_races")) == before
    assert spark.read.parquet(f"{silver}/silver_drivers").count() == 1


def test_bronze_load_reports_failure_and_stops(spark):
    folder = write_raw(spark, {"races": [race(1, 2024, 1)]})
    missing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # a source folder holding only circuits: the second table fails to load
    spark.read.parquet(f"{folder}/circuits.parquet").write.mode("overwrite").parquet(f"{missing}/circuits.parquet")
    rows = pipeline.load_bronze(spark, missing, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    assert [r.table_name for r in rows] == ["circuits", "status_codes"]
    assert rows[0].error is None and rows[1].error is not None and rows[1].row_count is None


def test_json_export_round_trip(spark):
    folder = write_raw(spark, {
        "races": [race(1, 2024, 1, date="\\N"), race(2, 2024, 2, date="2024-05-05")],
        "drivers": [driver(1, "A", "B")], "constructors": [team(1, "T")],
        "circuits": [{"circuitId": 1, "circuitRef": "c", "name": "C"}],
        "results": [result(1, 2, 1, 1, "1", points="25")],
    })
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {r.table_name: r.records for r in pipeline.export_gold_json(spark, folder, out).collect()}
    assert report["gold_season_schedule"] == 2
    lines = [json.loads(line) for p in Path(f"{out}/gold_season_schedule").glob("part-*.json")
             for line in p.read_text().splitlines()]
    by_race = {rec["raceId"]: rec for rec in lines}
    assert by_race[1]["raceDate"] is None and "winnerName" in by_race[1]
    assert by_race[2]["raceDate"] == "2024-05-05" and by_race[2]["winnerName"] == "A B"


def test_optional_sources_load_when_present(spark):
    from pitlane.schemas import raw_schema

    folder = write_raw(spark, {})
    # made up for the test: one season row in an optional source table
    spark.createDataFrame([("2024", "http://example.test/2024", None)], raw_schema("seasons")).write.parquet(
        f"{folder}/seasons.parquet"
    )
    rows = pipeline.load_bronze(spark, folder, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    assert [r.table_name for r in rows][-1] == "seasons" and rows[-1].row_count == 1
    assert "sprint_results" not in {r.table_name for r in rows}


def test_rerun_after_interrupted_refresh_equals_clean_run(spark, sf0001):
    clean = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pipeline.warehouse_refresh(spark, sf0001, clean)
    # An interrupted first attempt: only part of the source is there, so the raw load stops
    # after the first tables and nothing later is built.
    partial_source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ["circuits", "status_codes", "drivers"]:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{partial_source}/{name}.parquet")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(RuntimeError):
        pipeline.warehouse_refresh(spark, partial_source, target)
    report = _rows(pipeline.warehouse_refresh(spark, sf0001, target))
    assert report == _rows(pipeline.warehouse_refresh(spark, sf0001, clean))
    for layer, table in [("silver", "silver_lap_times"), ("gold", "gold_head_to_head_stats"),
                         ("gold", "gold_race_results_detail"), ("bronze", "results.parquet")]:
        assert _rows(spark.read.parquet(f"{target}/{layer}/{table}")) == _rows(
            spark.read.parquet(f"{clean}/{layer}/{table}")
        )


def test_command_line_quality_report(spark, sf0001, capsys):
    from pitlane.__main__ import main

    main(["quality", sf0001])
    assert "check_kind" in capsys.readouterr().out


def test_head_to_head_order_is_checked_on_the_written_table(spark):
    written = spark.createDataFrame([(1, 2), (3, 3)], "driverAId bigint, driverBId bigint")
    with pytest.raises(pipeline.DriverOrderError, match="1 rows"):
        pipeline.check_driver_order(written)


@pytest.mark.parametrize("job", [
    pytest.param(lambda spark, source, out: pipeline.build_gold(spark, source, gold_dir=out), id="build_gold"),
    pytest.param(lambda spark, source, out: pipeline.export_gold_json(spark, source, out), id="export_gold_json"),
    pytest.param(lambda spark, source, out: publish.publish_checked_gold(spark, source, out), id="publish_checked_gold"),
])
def test_tables_are_written_side_by_side(spark, monkeypatch, job):
    source = write_raw(spark, {
        "races": [race(1, 2024, 1)], "drivers": [driver(1, "A", "B")], "constructors": [team(1, "T")],
        "circuits": [{"circuitId": 1, "circuitRef": "c", "name": "C"}], "results": [result(1, 1, 1, 1, "1", points="25")],
    })
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lock, running, most = threading.Lock(), [], []

    def watched(write):
        def written(self, path, *args, **options):
            with lock:
                running.append(path)
                most.append(sum(one.startswith(out) for one in running))
            try:
                return write(self, path, *args, **options)
            finally:
                with lock:
                    running.remove(path)
        return written

    for kind in ("parquet", "json"):
        monkeypatch.setattr(DataFrameWriter, kind, watched(getattr(DataFrameWriter, kind)))
    assert job(spark, source, out).count() == 11
    assert 1 < max(most) <= pipeline.TABLES_AT_ONCE
