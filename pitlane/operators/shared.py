"""Building blocks shared by the gold tables and the serving queries.

Each block is defined once and reused, so every query that needs "results
with their season" or "standings at the season's final race" plans the same
sub-tree (and Spark can reuse its exchanges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.sources.tables import Tables


def season_results(t: Tables) -> DataFrame:
    """Current results of races on the calendar, with season, round, date and circuit."""
    races = t.races.select("race_id", "season_year", "round_number", "race_date", "circuit_id")
    return t.results.join(races, "race_id", "inner")


def final_race_per_season(t: Tables) -> DataFrame:
    """(season_year, final_race_id): the season's largest race id on the calendar."""
    return t.races.groupBy("season_year").agg(F.max("race_id").alias("final_race_id"))


def one_standing_per_entity(standings: DataFrame, entity: str, *extra_keys: str) -> DataFrame:
    """At most one standings row per (race, entity): the smallest standings id."""
    return (
        standings.groupBy("race_id", entity, *extra_keys)
        .agg(F.min_by(F.struct("position", "points", "position_text", "wins"), F.col("standings_id")).alias("s"))
        .select("race_id", entity, *extra_keys, "s.*")
    )


def final_standings(t: Tables, entity: str) -> DataFrame:
    """Championship position and points of each entity at its season's final race.

    ``entity`` is ``driver_id`` or ``constructor_id``; the output has
    (entity, season_year, championship_position, championship_points).
    """
    standings = t.driver_standings if entity == "driver_id" else t.constructor_standings
    finals = final_race_per_season(t).withColumnRenamed("final_race_id", "race_id")
    # Keep only the final races' rows (one small join) before picking one row per entity.
    at_final = standings.join(finals, "race_id", "inner")
    return (
        one_standing_per_entity(at_final, entity, "season_year")
        .select(
            entity,
            "season_year",
            F.col("position").alias("championship_position"),
            F.col("points").alias("championship_points"),
        )
    )


def latest_race(t: Tables) -> DataFrame:
    """The latest race on the calendar: largest season, then round, then race id.

    One row (none when races is empty).  Planned as a top-1 (per-partition top
    then merge), so it never sorts the calendar in one task.
    """
    return (
        t.races.orderBy(
            F.col("season_year").desc(), F.col("round_number").desc(), F.col("race_id").desc()
        )
        .limit(1)
        .select("race_id", "season_year", "round_number", "race_name", "race_date")
    )


def race_winner_result(t: Tables, position_col: str) -> DataFrame:
    """Per race, the result with ``position_col`` = 1 (smallest result id if several)."""
    return (
        t.results.where(F.col(position_col) == 1)
        .groupBy("race_id")
        .agg(
            F.min_by(F.struct("driver_id", "constructor_id", "result_id"), F.col("result_id")).alias("w")
        )
        .select("race_id", "w.driver_id", "w.constructor_id", "w.result_id")
    )
