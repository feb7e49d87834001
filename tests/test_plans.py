"""Physical plans: no all-pairs joins anywhere, hash aggregation on the lap table,
filters applied at the calendar scan, one-row broadcasts only."""

from __future__ import annotations

import contextlib
import io

import pytest

from test_against_sql import QUERIES

from pitlane.operators import analytics, serving, silver, strategy
from pitlane.operators.gold import GOLD_BUILDERS
from pitlane.sources.tables import Tables

WRITING_JOBS = {"build_silver", "build_gold", "export_gold_json", "warehouse_refresh",
                "results_stream_ingest", "url_comma_repair"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - WRITING_JOBS))
def test_no_all_pairs_join(spark, sf0001, name):
    build = GOLD_BUILDERS.get(name)  # these queries return what they wrote; the plan is the builder's
    tables = Tables(spark, sf0001)
    text = plan_text(build(tables) if build else QUERIES[name](spark, tables))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("query", [analytics.lap_time_stats, analytics.circuit_stops_per_race])
def test_lap_and_pit_aggregates_are_hash_based(spark, sf0001, query):
    text = plan_text(query(spark, Tables(spark, sf0001)))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_lap_statistics_read_only_needed_columns(spark, sf0001):
    text = plan_text(analytics.lap_time_stats(spark, Tables(spark, sf0001)))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("position" not in s and "time:" not in s for s in schemas)


def scanned_columns(text: str) -> str:
    return " ".join(line for line in text.splitlines() if line.startswith("ReadSchema"))


def test_only_needed_result_columns_are_read(spark, sf0001):
    read = scanned_columns(plan_text(serving.constructors_in_season(spark, Tables(spark, sf0001))))
    assert "constructorId" in read
    assert not any(f"{name}:" in read for name in ("laps", "milliseconds", "fastestLapSpeed", "fastestLapTime"))


@pytest.mark.parametrize("query", [analytics.lap_time_stats, analytics.lap_position_changes])
def test_lap_queries_shuffle_once(spark, sf0001, query):
    plan = plan_text(query(spark, Tables(spark, sf0001)))
    assert sum(line.startswith("Arguments: hashpartitioning") for line in plan.splitlines()) == 1


@pytest.mark.parametrize("query", [analytics.lap_position_changes, analytics.race_position_chart])
def test_repeated_laps_are_dropped_without_a_table_of_all_laps(spark, sf0001, query):
    """Before the cars are summed up, laps are sorted once and never grouped by a hash table."""
    plan = plan_text(query(spark, Tables(spark, sf0001)))
    keys = [line for line in plan.splitlines() if line.startswith("Keys [")]
    assert not any("lap_number" in line for line in keys)
    assert sum(line.startswith("Arguments: [") and "lap_number" in line and "ASC NULLS FIRST], false" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("query", [
    pytest.param(analytics.race_position_chart, id="race_position_chart"),
    pytest.param(analytics.race_gap_chart, id="race_gap_chart"),
    pytest.param(strategy.pit_stop_duels, id="pit_stop_duels"),
    pytest.param(serving.circuit_stats, id="circuit_stats"),
    pytest.param(lambda spark, tables: GOLD_BUILDERS["gold_circuit_race_stats"](tables), id="gold_circuit_race_stats"),
    pytest.param(analytics.lap_time_quantiles_approx, id="lap_time_quantiles_approx"),
])
def test_tasks_with_laps_are_not_merged(spark, sf0001, query):
    """Laps are dealt to a given number of tasks, so a task's share doesn't grow with the packed size Spark merges up to."""
    plan = plan_text(query(spark, Tables(spark, sf0001)))
    dealt = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(raceId")]
    assert any("REPARTITION_BY_NUM" in line for line in dealt)
    assert not any("REPARTITION_BY_COL" in line for line in dealt)


@pytest.mark.parametrize("query", [
    pytest.param(analytics.race_gap_chart, id="race_gap_chart"),
    pytest.param(strategy.pit_stop_duels, id="pit_stop_duels"),
    pytest.param(serving.circuit_stats, id="circuit_stats"),
    pytest.param(lambda spark, tables: GOLD_BUILDERS["gold_circuit_race_stats"](tables), id="gold_circuit_race_stats"),
    pytest.param(analytics.lap_time_quantiles_approx, id="lap_time_quantiles_approx"),
])
def test_more_laps_go_to_more_tasks(spark, sf0001, query, monkeypatch):
    """A task's share of the laps doesn't grow with the table, whatever the number of shuffle partitions."""
    tables = Tables(spark, sf0001)
    laps = tables.raw("lap_times").count()
    monkeypatch.setattr(silver, "ROWS_A_TASK", laps // 40)
    tasks = -(-laps // (laps // 40))
    plan = plan_text(query(spark, tables))
    assert any(line.startswith("Arguments: hashpartitioning(raceId") and f", {tasks})" in line for line in plan.splitlines())


def test_duels_join_no_tables(spark, sf0001):
    """Laps meet the stops in the task of their race: they are neither sent to all tasks nor dealt by lap."""
    plan = plan_text(strategy.pit_stop_duels(spark, Tables(spark, sf0001)))
    assert "Join" not in plan and "BroadcastExchange" not in plan
    assert not any("ENSURE_REQUIREMENTS" in line for line in plan.splitlines())
