"""Every query with an SQL statement of its result is compared with DuckDB
running that statement over the same raw tables (sf0.001 and sf0.01)."""

from __future__ import annotations

import pytest

from pitlane.operators import analytics, cleaning, quality, serving
from pitlane.result_sql import RESULT_SQL
from pitlane.plans import layers, pipeline
from pitlane.streaming import results_ingest

from compare import assert_same_rows

QUERIES = {
    "silver_drivers": layers.silver_drivers,
    "silver_circuits": layers.silver_circuits,
    "silver_races": layers.silver_races,
    "silver_constructors": layers.silver_constructors,
    "silver_race_results": layers.silver_race_results,
    "silver_pit_stops": layers.silver_pit_stops,
    "silver_lap_times": layers.silver_lap_times,
    "silver_qualifying": layers.silver_qualifying,
    "gold_driver_season_stats": layers.gold_driver_season_stats,
    "gold_constructor_season_stats": layers.gold_constructor_season_stats,
    "gold_driver_career_stats": layers.gold_driver_career_stats,
    "gold_circuit_race_stats": layers.gold_circuit_race_stats,
    "gold_driver_standings_current": layers.gold_driver_standings_current,
    "gold_constructor_profile": layers.gold_constructor_profile,
    "gold_constructor_standings_current": layers.gold_constructor_standings_current,
    "gold_season_schedule": layers.gold_season_schedule,
    "gold_race_qualifying": layers.gold_race_qualifying,
    "gold_race_results_detail": layers.gold_race_results_detail,
    "gold_head_to_head_stats": layers.gold_head_to_head_stats,
    "seasons_list": serving.seasons_list,
    "drivers_search": serving.drivers_search,
    "driver_season_stats": serving.driver_season_stats,
    "driver_season_history": serving.driver_season_history,
    "constructor_season_stats": serving.constructor_season_stats,
    "driver_career_stats": serving.driver_career_stats,
    "constructor_detail_profile": serving.constructor_detail_profile,
    "constructor_detail_seasons": serving.constructor_detail_seasons,
    "circuit_stats": serving.circuit_stats,
    "season_schedule": serving.season_schedule,
    "constructor_profiles": serving.constructor_profiles,
    "current_last_race": serving.current_last_race,
    "current_driver_standings": serving.current_driver_standings,
    "current_constructor_standings": serving.current_constructor_standings,
    "race_qualifying": serving.race_qualifying,
    "race_results_detail": serving.race_results_detail,
    "season_race_list": serving.season_race_list,
    "head_to_head": serving.head_to_head,
    "constructors_in_season": serving.constructors_in_season,
    "driver_standings_topk": serving.driver_standings_topk,
    "constructor_standings_topk": serving.constructor_standings_topk,
    "race_winners": serving.race_winners,
    "career_from_history": serving.career_from_history,
    "constructor_search": serving.constructor_search,
    "standings_progression_drivers": analytics.standings_progression_drivers,
    "standings_progression_constructors": analytics.standings_progression_constructors,
    "standings_reconciliation": analytics.standings_reconciliation,
    "qualifying_gaps": analytics.qualifying_gaps,
    "pit_stop_strategy": analytics.pit_stop_strategy,
    "circuit_stops_per_race": analytics.circuit_stops_per_race,
    "lap_time_stats": analytics.lap_time_stats,
    "lap_position_changes": analytics.lap_position_changes,
    "race_position_chart": analytics.race_position_chart,
    "race_stints": analytics.race_stints,
    "race_gap_chart": analytics.race_gap_chart,
    "title_deciders": analytics.title_deciders,
    "season_champions": analytics.season_champions,
    "race_fastest_laps": analytics.race_fastest_laps,
    "circuit_lap_records": analytics.circuit_lap_records,
    "constructor_reliability": analytics.constructor_reliability,
    "driver_pit_stop_ranking": analytics.driver_pit_stop_ranking,
    "driver_form_trend": analytics.driver_form_trend,
    "table_row_counts": quality.table_row_counts,
    "pk_violations": quality.pk_violations,
    "notnull_violations": quality.notnull_violations,
    "check_violations": quality.check_violations,
    "ri_violations": quality.ri_violations,
    "cast_failures": quality.cast_failures,
    "data_quality_report": quality.data_quality_report,
    "url_comma_repair": cleaning.url_comma_repair,
    "build_silver": pipeline.build_silver,
    "build_gold": pipeline.build_gold,
    "export_gold_json": pipeline.export_gold_json,
    "warehouse_refresh": pipeline.warehouse_refresh,
    "results_stream_ingest": results_ingest.results_stream_ingest,
}

# Queries whose rows come in a total order that the statement also fixes.
ORDERED = {
    "seasons_list", "drivers_search", "driver_season_stats", "driver_season_history",
    "constructor_season_stats", "driver_career_stats", "constructor_detail_seasons", "circuit_stats",
    "season_schedule", "constructor_profiles", "current_driver_standings",
    "current_constructor_standings", "race_qualifying", "race_results_detail", "season_race_list",
    "head_to_head", "constructors_in_season", "driver_standings_topk", "constructor_standings_topk",
    "race_winners", "constructor_search", "driver_pit_stop_ranking",
}


def test_every_statement_has_a_query():
    assert set(RESULT_SQL) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(RESULT_SQL))
@pytest.mark.parametrize("size", ["sf0001", "sf001", "odd_settled"])
def test_query_matches_sql(spark, request, name, size):
    source = request.getfixturevalue(size)
    df = QUERIES[name](spark, source)
    assert_same_rows(df, RESULT_SQL[name], source, ordered=name in ORDERED)
