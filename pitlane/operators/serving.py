"""Parameterised serving queries: the questions the web front end asks.

Every function takes ``(spark, source, **parameters)`` where ``source`` is the
raw source folder (or an existing ``Tables``) and returns a lazy DataFrame.
Parameters are bound as literals in the plan, never formatted into SQL text.
Filters on a season, driver, constructor or race are written on top of the
shared builders; Catalyst pushes them below the aggregations and joins down to
the scans.  A default that depends on the data (such as "the first race of
the season that has a result") is resolved inside the plan, without
collecting anything to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.stats import percent_half_up, ratio_half_up
from pitlane.operators import gold as G
from pitlane.operators.shared import final_standings, latest_race, season_results
from pitlane.sources.tables import Tables, tables_of

DEFAULT_SEASON = 2024


def _like_pattern(q: str) -> str:
    """``%q%`` for LIKE where only ``%`` and ``_`` in ``q`` are wildcards."""
    return "%" + q.replace("\\", "\\\\") + "%"


def _normalise_term(q: str | None) -> str:
    return (q or "").strip().lower()


def first_race_with_result(t: Tables, season: int) -> DataFrame:
    """One-row frame: smallest race id of ``season`` that has a result."""
    return (
        season_results(t)
        .where(F.col("season_year") == F.lit(season))
        .agg(F.min("race_id").alias("race_id"))
        .where(F.col("race_id").isNotNull())
    )


def _restrict_to_race(df: DataFrame, t: Tables, race_id: int | None, season: int) -> DataFrame:
    if race_id is not None:
        return df.where(F.col("race_id") == F.lit(race_id))
    target = F.broadcast(first_race_with_result(t, season))
    return df.join(target, "race_id", "left_semi").select(*df.columns)


# --------------------------------------------------------------------------
def seasons_list(spark: SparkSession, source) -> DataFrame:
    """Every season with a race on the calendar, newest first."""
    t = tables_of(spark, source)
    return (
        t.races.select(F.col("season_year").alias("season"))
        .distinct()
        .orderBy(F.col("season").desc())
    )


def drivers_search(spark: SparkSession, source, q: str | None = "ka") -> DataFrame:
    """Drivers whose full name contains ``q`` (case-insensitive; ``%``/``_`` are
    wildcards); at most 100 by name, or every driver when ``q`` is empty."""
    t = tables_of(spark, source)
    term = _normalise_term(q)
    d = t.drivers.select("driver_id", "full_name", "nationality", "code")
    ordered = [F.col("full_name").asc_nulls_last(), F.col("driver_id").asc()]
    if not term:
        return d.orderBy(*ordered)
    return (
        d.where(F.lower(F.col("full_name")).like(_like_pattern(term)))
        .orderBy(*ordered)
        .limit(100)
    )


def driver_season_stats(
    spark: SparkSession, source, season: int = DEFAULT_SEASON, driver_id: int | None = None
) -> DataFrame:
    """Season statistics of every driver in one season (optionally one driver), by points."""
    t = tables_of(spark, source)
    df = G.driver_season_frame(t).where(F.col("season_year") == F.lit(season))
    if driver_id is not None:
        df = df.where(F.col("driver_id") == F.lit(driver_id))
    return df.orderBy(
        F.col("points_scored").desc_nulls_last(), F.col("wins").desc(), F.col("driver_id").asc()
    )


def driver_season_history(spark: SparkSession, source, driver_id: int = 1) -> DataFrame:
    """One driver's statistics for every season raced, newest season first."""
    t = tables_of(spark, source)
    return (
        G.driver_season_frame(t)
        .where(F.col("driver_id") == F.lit(driver_id))
        .orderBy(F.col("season_year").desc())
    )


def constructor_season_stats(spark: SparkSession, source, season: int = DEFAULT_SEASON) -> DataFrame:
    """Season statistics of every constructor in one season, by points."""
    t = tables_of(spark, source)
    return (
        G.gold_constructor_season_stats(t)
        .where(F.col("season_year") == F.lit(season))
        .orderBy(
            F.col("points_scored").desc_nulls_last(), F.col("wins").desc(),
            F.col("constructor_id").asc(),
        )
    )


def driver_career_stats(spark: SparkSession, source, driver_id: int | None = None) -> DataFrame:
    """Career totals of every driver with a result (drivers missing from the drivers
    table included, without names), by points."""
    t = tables_of(spark, source)
    r = season_results(t)
    if driver_id is not None:
        r = r.where(F.col("driver_id") == F.lit(driver_id))
    totals = r.groupBy("driver_id").agg(
        F.min("season_year").alias("career_start_year"),
        F.max("season_year").alias("career_end_year"),
        F.count_distinct("season_year").alias("seasons_active"),
        F.count(F.lit(1)).alias("total_races"),
        F.count_if(F.col("finish_position") == 1).alias("total_wins"),
        F.count_if(F.col("finish_position") <= 3).alias("total_podiums"),
        F.count_if(F.col("grid_position") == 1).alias("total_poles"),
        F.count_if(F.col("is_dnf")).alias("total_dnfs"),
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("total_points"),
        F.sum("finish_position").alias("_fin_sum"),
        F.count("finish_position").alias("_fin_n"),
    )
    titles = (
        final_standings(t, "driver_id")
        .where(F.col("championship_position") == 1)
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("championships"))
    )
    drivers = t.drivers.select("driver_id", "full_name", "nationality")
    return (
        totals.join(drivers, "driver_id", "left")
        .join(titles, "driver_id", "left")
        .select(
            "driver_id", "full_name", "nationality", "career_start_year", "career_end_year",
            "seasons_active", "total_races", "total_wins", "total_podiums", "total_poles",
            "total_dnfs", "total_points",
            percent_half_up(F.col("total_wins"), F.col("total_races")).alias("win_rate_pct"),
            percent_half_up(F.col("total_podiums"), F.col("total_races")).alias("podium_rate_pct"),
            ratio_half_up(F.col("_fin_sum"), F.col("_fin_n"), 2).alias("avg_finish_position"),
            F.coalesce(F.col("championships"), F.lit(0)).cast("bigint").alias("championships"),
        )
        .orderBy(F.col("total_points").desc(), F.col("driver_id").asc())
    )


_PROFILE_COLUMNS = [
    "constructor_id", "constructor_ref", "name", "nationality", "wikipedia_url",
    "first_season_year", "last_season_year", "seasons_raced", "total_race_entries", "total_wins",
    "total_podiums", "total_poles", "total_fastest_laps", "total_career_points",
    "total_drivers_fielded",
]


def constructor_detail_profile(spark: SparkSession, source, constructor_id: int = 1) -> DataFrame:
    """All-time profile of one constructor (at most one row), without championships."""
    t = tables_of(spark, source)
    return (
        G.constructor_profile_frame(t)
        .where(F.col("constructor_id") == F.lit(constructor_id))
        .select(*_PROFILE_COLUMNS)
    )


def constructor_detail_seasons(spark: SparkSession, source, constructor_id: int = 1) -> DataFrame:
    """One constructor's statistics for every season raced, newest first."""
    t = tables_of(spark, source)
    return (
        G.gold_constructor_season_stats(t)
        .where(F.col("constructor_id") == F.lit(constructor_id))
        .orderBy(F.col("season_year").desc())
    )


def circuit_stats(spark: SparkSession, source) -> DataFrame:
    """Per circuit: races held, years, top winner, mean stop number and exact mean
    lap time; busiest circuits first."""
    t = tables_of(spark, source)
    return G.circuit_frame(t).orderBy(
        F.col("total_races_held").desc(), F.col("circuit_id").asc()
    )


def season_schedule(
    spark: SparkSession, source, season: int = DEFAULT_SEASON, as_of: dt.date = G.DEFAULT_AS_OF
) -> DataFrame:
    """One season's calendar with circuit, status against ``as_of``, winner and sprint flag."""
    t = tables_of(spark, source)
    s = G.schedule_frame(t, as_of).where(F.col("season_year") == F.lit(season))
    return s.select(
        "race_id",
        F.col("season_year").alias("season"),
        F.col("round_number").alias("round"),
        "race_name",
        F.col("race_url").alias("race_wiki_url"),
        "race_date",
        "race_time",
        "circuit_id",
        "circuit_name",
        "circuit_location",
        "circuit_country",
        "circuit_lat",
        "circuit_lng",
        "race_status",
        "winner_name",
        "winner_constructor",
        "is_sprint_weekend",
    ).orderBy(F.col("round").asc(), F.col("race_id").asc())


def constructor_profiles(spark: SparkSession, source) -> DataFrame:
    """All-time profiles of every constructor with results, most points first."""
    t = tables_of(spark, source)
    return (
        G.constructor_profile_frame(t)
        .select(*_PROFILE_COLUMNS)
        .orderBy(F.col("total_career_points").desc_nulls_last(), F.col("constructor_id").asc())
    )


def current_last_race(spark: SparkSession, source) -> DataFrame:
    """The latest race on the calendar (highest round of the latest season)."""
    t = tables_of(spark, source)
    return latest_race(t).select(
        "race_id",
        F.col("season_year").alias("season"),
        F.col("round_number").alias("round"),
        "race_name",
        "race_date",
    )


def current_driver_standings(spark: SparkSession, source) -> DataFrame:
    """Driver championship table at the latest race, with each driver's team there."""
    t = tables_of(spark, source)
    last = F.broadcast(latest_race(t).select("race_id"))
    teams = t.constructors.select("constructor_id", "constructor_name")
    team_in_race = (
        t.results.join(last, "race_id", "inner")
        .join(teams, "constructor_id", "inner")
        .groupBy("driver_id")
        .agg(
            F.max_by(F.struct("constructor_id", "constructor_name"), F.col("result_id")).alias("c")
        )
        .select("driver_id", "c.constructor_id", "c.constructor_name")
    )
    return (
        t.driver_standings.join(last, "race_id", "inner")
        .join(t.drivers.select("driver_id", "code", "full_name", "nationality"), "driver_id", "inner")
        .join(team_in_race, "driver_id", "inner")
        .select(
            "position", "position_text", "driver_id", "code", "full_name", "nationality",
            "constructor_id", "constructor_name", "points", "wins",
        )
        .orderBy(F.col("position").asc_nulls_last(), F.col("driver_id").asc())
    )


def current_constructor_standings(spark: SparkSession, source) -> DataFrame:
    """Constructor championship table at the latest race."""
    t = tables_of(spark, source)
    last = F.broadcast(latest_race(t).select("race_id"))
    return (
        t.constructor_standings.join(last, "race_id", "inner")
        .join(t.constructors, "constructor_id", "inner")
        .select(
            F.col("position").alias("standing_position"), "position_text", "constructor_id",
            "constructor_ref", "constructor_name", "nationality", "points", "wins",
        )
        .orderBy(F.col("standing_position").asc_nulls_last(), F.col("constructor_id").asc())
    )


def race_qualifying(spark: SparkSession, source, race_id: int | None = None) -> DataFrame:
    """Qualifying sheet of one race (default: the first 2024 race with a result)."""
    t = tables_of(spark, source)
    q = _restrict_to_race(G.qualifying_frame(t), t, race_id, DEFAULT_SEASON)
    return q.select(
        "qualify_id",
        "race_id",
        F.col("season_year").alias("season"),
        "race_name",
        F.col("qualify_position").alias("qualifying_position"),
        "driver_number",
        "driver_id",
        "driver_code",
        "driver_name",
        "driver_nationality",
        "constructor_id",
        "constructor_name",
        "q1_time",
        "q2_time",
        "q3_time",
        "best_qualifying_time",
        F.col("best_session").alias("session_reached"),
        "grid_position",
    ).orderBy(F.col("qualifying_position").asc_nulls_last(), F.col("qualify_id").asc())


def race_results_detail(
    spark: SparkSession, source, season: int = DEFAULT_SEASON, race_id: int | None = None
) -> DataFrame:
    """Full classification of one race of ``season`` with gaps to the winner."""
    t = tables_of(spark, source)
    d = G.results_detail_frame(t).where(F.col("season") == F.lit(season))
    d = _restrict_to_race(d, t, race_id, season)
    return d.orderBy(F.col("position_order").asc_nulls_last(), F.col("result_id").asc())


def season_race_list(spark: SparkSession, source, season: int = DEFAULT_SEASON) -> DataFrame:
    """One season's races with circuit and winner name, in round order."""
    t = tables_of(spark, source)
    races = t.races.where(F.col("season_year") == F.lit(season))
    winners = (
        t.results.where(F.col("finish_position") == 1)
        .groupBy("race_id")
        .agg(F.min_by("driver_id", F.col("result_id")).alias("winner_id"))
    )
    names = t.drivers.select(F.col("driver_id").alias("winner_id"), F.col("full_name").alias("winner_name"))
    return (
        races.join(t.circuits.select("circuit_id", "circuit_name"), "circuit_id", "inner")
        .join(winners, "race_id", "left")
        .join(names, "winner_id", "left")
        .select(
            "race_id", F.col("round_number").alias("round"), "race_name", "race_date",
            "circuit_name", "winner_name",
        )
        .orderBy(F.col("round").asc(), F.col("race_id").asc())
    )


def head_to_head(
    spark: SparkSession, source, season: int = DEFAULT_SEASON, constructor_id: int | None = None
) -> DataFrame:
    """Teammate comparisons of one season (optionally one team); most compared pairs
    first, at most 200."""
    t = tables_of(spark, source)
    h = G.head_to_head_frame(t).where(F.col("season") == F.lit(season))
    if constructor_id is not None:
        h = h.where(F.col("constructor_id") == F.lit(constructor_id))
    return (
        h.where(F.col("races_compared") > 0)
        .orderBy(
            F.col("races_compared").desc(), F.col("driver_a_id").asc(), F.col("driver_b_id").asc(),
            F.col("constructor_id").asc(),
        )
        .limit(200)
    )


def constructors_in_season(spark: SparkSession, source, season: int = DEFAULT_SEASON) -> DataFrame:
    """Constructors with at least one result in ``season``, by name."""
    t = tables_of(spark, source)
    present = (
        season_results(t)
        .where(F.col("season_year") == F.lit(season))
        .select("constructor_id")
        .distinct()
    )
    return (
        t.constructors.join(present, "constructor_id", "left_semi")
        .select("constructor_id", "constructor_name")
        .orderBy(F.col("constructor_name").asc_nulls_last(), F.col("constructor_id").asc())
    )


def driver_standings_topk(
    spark: SparkSession, source, season: int = DEFAULT_SEASON, k: int = 20
) -> DataFrame:
    """Top ``k`` drivers of a season by points summed from results, split by team name."""
    t = tables_of(spark, source)
    r = season_results(t).where(F.col("season_year") == F.lit(season))
    agg = (
        r.groupBy("driver_id", "constructor_id")
        .agg(
            F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("points"),
            F.count_if(F.col("finish_position") == 1).alias("wins"),
        )
        .join(t.drivers.select("driver_id", F.col("full_name").alias("driver_name")), "driver_id", "inner")
        .join(t.constructors.select("constructor_id", "constructor_name"), "constructor_id", "inner")
        .groupBy("driver_id", "driver_name", "constructor_name")
        .agg(F.sum("points").alias("points"), F.sum("wins").alias("wins"))
    )
    return agg.orderBy(
        F.col("points").desc(), F.col("wins").desc(), F.col("driver_name").asc_nulls_last(),
        F.col("driver_id").asc(), F.col("constructor_name").asc_nulls_last(),
    ).limit(k)


def constructor_standings_topk(
    spark: SparkSession, source, season: int = DEFAULT_SEASON, k: int = 10
) -> DataFrame:
    """Top ``k`` constructors of a season by points summed from results."""
    t = tables_of(spark, source)
    r = season_results(t).where(F.col("season_year") == F.lit(season))
    agg = (
        r.groupBy("constructor_id")
        .agg(
            F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("points"),
            F.count_if(F.col("finish_position") == 1).alias("wins"),
        )
        .join(t.constructors.select("constructor_id", "constructor_name"), "constructor_id", "inner")
        .select("constructor_id", "constructor_name", "points", "wins")
    )
    return agg.orderBy(
        F.col("points").desc(), F.col("wins").desc(), F.col("constructor_name").asc_nulls_last(),
        F.col("constructor_id").asc(),
    ).limit(k)


def race_winners(spark: SparkSession, source, season: int = DEFAULT_SEASON) -> DataFrame:
    """Winners of every race of a season, shared wins included."""
    t = tables_of(spark, source)
    r = season_results(t).where(
        (F.col("season_year") == F.lit(season)) & (F.col("finish_position") == 1)
    )
    races = t.races.select("race_id", "race_name")
    return (
        r.join(races, "race_id", "inner")
        .join(t.drivers.select("driver_id", F.col("full_name").alias("winner_name")), "driver_id", "inner")
        .join(t.constructors.select("constructor_id", "constructor_name"), "constructor_id", "inner")
        .select(
            "race_id",
            F.col("round_number").alias("round"),
            "race_name",
            F.col("driver_id").alias("winner_driver_id"),
            "winner_name",
            F.col("constructor_id").alias("winner_constructor_id"),
            "constructor_name",
        )
        .orderBy(F.col("round").asc(), F.col("race_id").asc(), F.col("winner_driver_id").asc())
    )


def career_from_history(spark: SparkSession, source) -> DataFrame:
    """Roll each driver's season rows up into a career, weighting the (already
    rounded) season mean finish by the entries of that season."""
    t = tables_of(spark, source)
    s = G.driver_season_frame(t)
    # Season means carry one decimal, so mean*10 is a whole number: the weighted
    # sum stays exact in integers.
    tenths = F.round(F.col("avg_finish_position") * 10).cast("bigint")
    weighted = F.when(F.col("avg_finish_position").isNotNull(), tenths * F.col("races_entered"))
    weight = F.when(F.col("avg_finish_position").isNotNull(), F.col("races_entered"))
    agg = s.groupBy("driver_id").agg(
        F.first("full_name", ignorenulls=True).alias("full_name"),
        F.first("nationality", ignorenulls=True).alias("nationality"),
        F.min("season_year").alias("career_start_year"),
        F.max("season_year").alias("career_end_year"),
        F.count(F.lit(1)).alias("seasons_active"),
        F.sum("races_entered").alias("total_races"),
        F.sum("wins").alias("total_wins"),
        F.sum("podiums").alias("total_podiums"),
        F.sum("poles").alias("total_poles"),
        F.sum("dnfs").alias("total_dnfs"),
        F.sum("points_scored").alias("total_points"),
        F.sum(weighted).alias("_w_sum"),
        F.sum(weight).alias("_w_n"),
        F.count_if(F.col("championship_position") == 1).alias("championships"),
    )
    return agg.select(
        "driver_id", "full_name", "nationality", "career_start_year", "career_end_year",
        "seasons_active", "total_races", "total_wins", "total_podiums", "total_poles",
        "total_dnfs", "total_points",
        percent_half_up(F.col("total_wins"), F.col("total_races")).alias("win_rate_pct"),
        percent_half_up(F.col("total_podiums"), F.col("total_races")).alias("podium_rate_pct"),
        # sum(tenths * n) / (10 * sum(n)) rounded to 2 decimals
        ratio_half_up(F.col("_w_sum"), F.col("_w_n") * F.lit(10), 2).alias("avg_finish_position"),
        "championships",
    )


def constructor_search(spark: SparkSession, source, q: str | None = "ka") -> DataFrame:
    """Constructor profiles whose name contains ``q`` as a plain substring, any case."""
    t = tables_of(spark, source)
    term = _normalise_term(q)
    p = G.constructor_profile_frame(t).select(*_PROFILE_COLUMNS)
    if term:
        p = p.where(F.lower(F.col("name")).contains(F.lit(term)))
    return p.orderBy(F.col("total_career_points").desc_nulls_last(), F.col("constructor_id").asc())
