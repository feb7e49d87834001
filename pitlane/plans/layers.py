"""Each typed (silver) and serving (gold) table as a query over a raw source.

These take ``(spark, source)``, where ``source`` is the raw source folder or a
``Tables``.  Each refresh replaces the table in the source's store, where ``Store.table``
reads it by name, and returns its rows.  A table handed out earlier stays readable, and a
refresh that stops halfway leaves nothing but an unused folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import gold as G
from pitlane.operators import silver as S
from pitlane.plans.pipeline import check_driver_order, conform
from pitlane.plans.store import Store
from pitlane.schemas import GOLD_SCHEMAS, SILVER_KEYS, SILVER_SCHEMAS
from pitlane.session import default_location
from pitlane.sources.tables import tables_of


def _refreshed(spark: SparkSession, source, name: str, df: DataFrame, season: Column | None = None) -> DataFrame:
    """Replace the stored table by ``df``, checked against its declared schema, and return its rows."""
    store = Store(spark, default_location(spark, "tables", tables_of(spark, source).raw_dir))
    store.put(name, conform(df, name, (SILVER_SCHEMAS | GOLD_SCHEMAS)[name]), season)
    if name == "gold_head_to_head_stats":
        check_driver_order(store.table(name))
    store.commit()
    return store.table(name)


def _typed(spark: SparkSession, source, name: str) -> DataFrame:
    """A typed table, sorted by its key within files."""
    raw_table, build = S.SILVER_BUILDERS[name]
    typed = build(tables_of(spark, source).raw(raw_table))
    return _refreshed(spark, source, name, typed.sortWithinPartitions(*SILVER_KEYS[name]))


def silver_drivers(spark: SparkSession, source) -> DataFrame:
    """Typed drivers, one row per driver."""
    return _typed(spark, source, "silver_drivers")


def silver_circuits(spark: SparkSession, source) -> DataFrame:
    """Typed circuits with numeric coordinates and altitude."""
    return _typed(spark, source, "silver_circuits")


def silver_races(spark: SparkSession, source) -> DataFrame:
    """Typed races; fails on an unparsable season or round."""
    return _typed(spark, source, "silver_races")


def silver_constructors(spark: SparkSession, source) -> DataFrame:
    """Typed constructors, one row per constructor."""
    return _typed(spark, source, "silver_constructors")


def silver_race_results(spark: SparkSession, source) -> DataFrame:
    """Typed results, the latest delivery per result id, with the DNF flag."""
    return _typed(spark, source, "silver_race_results")


def silver_pit_stops(spark: SparkSession, source) -> DataFrame:
    """Typed pit stops, one row per race, driver and stop."""
    return _typed(spark, source, "silver_pit_stops")


def silver_lap_times(spark: SparkSession, source) -> DataFrame:
    """Typed lap times, one row per race, driver and lap."""
    return _typed(spark, source, "silver_lap_times")


def silver_qualifying(spark: SparkSession, source) -> DataFrame:
    """Typed qualifying with the last session reached."""
    return _typed(spark, source, "silver_qualifying")


def gold_driver_season_stats(spark: SparkSession, source) -> DataFrame:
    return _refreshed(spark, source, "gold_driver_season_stats", G.gold_driver_season_stats(tables_of(spark, source)))


def gold_constructor_season_stats(spark: SparkSession, source) -> DataFrame:
    return _refreshed(spark, source, "gold_constructor_season_stats", G.gold_constructor_season_stats(tables_of(spark, source)))


def gold_driver_career_stats(spark: SparkSession, source) -> DataFrame:
    return _refreshed(spark, source, "gold_driver_career_stats", G.gold_driver_career_stats(tables_of(spark, source)))


def gold_circuit_race_stats(spark: SparkSession, source) -> DataFrame:
    return _refreshed(spark, source, "gold_circuit_race_stats", G.gold_circuit_race_stats(tables_of(spark, source)))


def gold_driver_standings_current(spark: SparkSession, source) -> DataFrame:
    return _refreshed(spark, source, "gold_driver_standings_current", G.gold_driver_standings_current(tables_of(spark, source)))


def gold_constructor_profile(spark: SparkSession, source) -> DataFrame:
    return _refreshed(spark, source, "gold_constructor_profile", G.gold_constructor_profile(tables_of(spark, source)))


def gold_constructor_standings_current(spark: SparkSession, source) -> DataFrame:
    return _refreshed(spark, source, "gold_constructor_standings_current", G.gold_constructor_standings_current(tables_of(spark, source)))


def gold_season_schedule(spark: SparkSession, source, as_of: dt.date = G.DEFAULT_AS_OF) -> DataFrame:
    return _refreshed(spark, source, "gold_season_schedule", G.gold_season_schedule(tables_of(spark, source), as_of))


def gold_race_qualifying(spark: SparkSession, source) -> DataFrame:
    return _refreshed(spark, source, "gold_race_qualifying", G.gold_race_qualifying(tables_of(spark, source)))


def gold_race_results_detail(spark: SparkSession, source) -> DataFrame:
    return _refreshed(spark, source, "gold_race_results_detail", G.gold_race_results_detail(tables_of(spark, source)), F.col("season"))


def gold_head_to_head_stats(spark: SparkSession, source) -> DataFrame:
    return _refreshed(spark, source, "gold_head_to_head_stats", G.gold_head_to_head_stats(tables_of(spark, source)))
