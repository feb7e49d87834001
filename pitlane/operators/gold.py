"""The eleven pre-aggregated serving (gold) tables.

Every builder takes a ``Tables`` and returns a lazy DataFrame.  Dimensions are
joined after aggregation, on the group key, so the shuffles carry only ids and
counters; Spark broadcasts a dimension only when its measured size is under
the broadcast threshold, and otherwise plans a sort-merge join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.stats import percent_half_up, ratio_half_up
from pitlane.operators.shared import (
    final_standings,
    latest_race,
    race_winner_result,
    season_results,
)
from pitlane.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2024, 6, 30)


# --------------------------------------------------------------------------
# driver season statistics
# --------------------------------------------------------------------------
def driver_season_frame(t: Tables) -> DataFrame:
    """Per (driver, season) statistics with points as doubles and the last team's id.

    Only drivers present in the drivers table and races on the calendar count.
    The last team is chosen inside the same aggregation (``max_by`` over race
    date, race id, result id), so no second pass over the results is needed.
    """
    r = season_results(t)
    agg = r.groupBy("driver_id", "season_year").agg(
        F.count(F.lit(1)).alias("races_entered"),
        F.count_if(F.col("finish_position") == 1).alias("wins"),
        F.count_if(F.col("finish_position") <= 3).alias("podiums"),
        F.count_if(F.col("grid_position") == 1).alias("poles"),
        F.count_if(F.col("is_dnf")).alias("dnfs"),
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("points_scored"),
        ratio_half_up(F.sum("finish_position"), F.count("finish_position"), 1).alias(
            "avg_finish_position"
        ),
        ratio_half_up(F.sum("grid_position"), F.count("grid_position"), 1).alias(
            "avg_grid_position"
        ),
        F.count_if(
            F.col("fastest_lap_number").isNotNull() & F.col("fastest_lap_speed").isNotNull()
        ).alias("fastest_laps"),
        F.max_by("constructor_id", F.struct("race_date", "race_id", "result_id")).alias(
            "last_team_id"
        ),
    )
    drivers = t.drivers.select("driver_id", "full_name", "nationality")
    teams = t.constructors.select(
        F.col("constructor_id").alias("last_team_id"), "constructor_name"
    )
    champ = final_standings(t, "driver_id")
    return (
        agg.join(drivers, "driver_id", "inner")
        .join(teams, "last_team_id", "left")
        .join(champ, ["driver_id", "season_year"], "left")
        .select(
            "driver_id",
            "season_year",
            "full_name",
            "nationality",
            "constructor_name",
            F.when(F.col("constructor_name").isNotNull(), F.col("last_team_id")).alias(
                "last_constructor_id"
            ),
            "races_entered",
            "wins",
            "podiums",
            "poles",
            "dnfs",
            "points_scored",
            "avg_finish_position",
            "avg_grid_position",
            "fastest_laps",
            "championship_position",
            "championship_points",
        )
    )


def gold_driver_season_stats(t: Tables) -> DataFrame:
    """One row per (driver, season): entries, wins, podiums, poles, DNFs, points,
    averages, fastest laps, final championship place and last team."""
    return driver_season_frame(t).select(
        "driver_id",
        "season_year",
        "full_name",
        "nationality",
        "constructor_name",
        "races_entered",
        "wins",
        "podiums",
        "poles",
        "dnfs",
        F.col("points_scored").cast("decimal(10,2)").alias("points_scored"),
        "avg_finish_position",
        "avg_grid_position",
        "fastest_laps",
        "championship_position",
        F.col("championship_points").cast("decimal(10,2)").alias("championship_points"),
    )


# --------------------------------------------------------------------------
# constructor season statistics
# --------------------------------------------------------------------------
def gold_constructor_season_stats(t: Tables) -> DataFrame:
    """One row per (constructor, season): races, wins, podiums, poles, DNFs,
    points, drivers used and final championship place."""
    r = season_results(t)
    agg = r.groupBy("constructor_id", "season_year").agg(
        F.count_distinct("race_id").alias("races_entered"),
        F.count_if(F.col("finish_position") == 1).alias("wins"),
        F.count_if(F.col("finish_position") <= 3).alias("podiums"),
        F.count_if(F.col("grid_position") == 1).alias("poles"),
        F.count_if(F.col("is_dnf")).alias("dnfs"),
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("points_scored"),
        F.count_distinct("driver_id").alias("drivers_used"),
    )
    teams = t.constructors.select("constructor_id", "constructor_name", "nationality")
    champ = final_standings(t, "constructor_id")
    return (
        agg.join(teams, "constructor_id", "inner")
        .join(champ, ["constructor_id", "season_year"], "left")
        .select(
            "constructor_id",
            "season_year",
            "constructor_name",
            "nationality",
            "races_entered",
            "wins",
            "podiums",
            "poles",
            "dnfs",
            "points_scored",
            "drivers_used",
            "championship_position",
            "championship_points",
        )
    )


# --------------------------------------------------------------------------
# driver careers
# --------------------------------------------------------------------------
def gold_driver_career_stats(t: Tables, season_stats: DataFrame | None = None) -> DataFrame:
    """Career totals rolled up from the season table (one row per driver in it).

    ``season_stats`` is the written season table when the pipeline runs; by
    default it is computed.  The mean finish is exact (over all results), not
    a mean of rounded season means.
    """
    s = season_stats if season_stats is not None else gold_driver_season_stats(t)
    totals = s.groupBy("driver_id").agg(
        F.min("season_year").alias("career_start_year"),
        F.max("season_year").alias("career_end_year"),
        F.count_distinct("season_year").alias("seasons_active"),
        F.sum("races_entered").alias("total_races"),
        F.sum("wins").alias("total_wins"),
        F.sum("podiums").alias("total_podiums"),
        F.sum("poles").alias("total_poles"),
        F.sum("dnfs").alias("total_dnfs"),
        F.sum("points_scored").alias("total_points"),
        F.count_if(F.col("championship_position") == 1).alias("championships"),
    )
    finish = season_results(t).groupBy("driver_id").agg(
        F.avg("finish_position").alias("avg_finish_position")
    )
    drivers = t.drivers.select("driver_id", "full_name", "nationality")
    return (
        totals.join(drivers, "driver_id", "left")
        .join(finish, "driver_id", "left")
        .select(
            "driver_id",
            "full_name",
            "nationality",
            "career_start_year",
            "career_end_year",
            "seasons_active",
            "total_races",
            "total_wins",
            "total_podiums",
            "total_poles",
            "total_dnfs",
            F.col("total_points").cast("decimal(20,2)").alias("total_points"),
            percent_half_up(F.col("total_wins"), F.col("total_races")).alias("win_rate_pct"),
            percent_half_up(F.col("total_podiums"), F.col("total_races")).alias("podium_rate_pct"),
            "avg_finish_position",
            "championships",
        )
    )


# --------------------------------------------------------------------------
# circuits
# --------------------------------------------------------------------------
def circuit_frame(t: Tables) -> DataFrame:
    """Per hosting circuit: races held, years, top winner, mean stop number and the
    exact mean lap time (double).  Pit stops and laps are pre-aggregated per race
    before meeting the calendar, so the big tables shuffle only partial sums."""
    races = t.races.select("race_id", "circuit_id", "season_year")
    # races hold one row per race id, so counting rows counts distinct races
    held = races.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("total_races_held"),
        F.min("season_year").alias("first_race_year"),
        F.max("season_year").alias("last_race_year"),
    )
    wins = (
        season_results(t)
        .where(F.col("finish_position") == 1)
        .groupBy("circuit_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("circuit_id")
        .agg(
            F.max_by(F.struct("driver_id", "n"), F.struct(F.col("n"), -F.col("driver_id"))).alias(
                "top"
            )
        )
        .select("circuit_id", F.col("top.driver_id").alias("top_driver_id"), F.col("top.n").alias("most_wins_count"))
    )
    names = t.drivers.select(F.col("driver_id").alias("top_driver_id"), F.col("full_name").alias("most_wins_driver"))
    stops = (
        t.pit_stops.groupBy("race_id")
        .agg(F.sum("stop_number").alias("s"), F.count("stop_number").alias("n"))
        .join(races, "race_id", "inner")
        .groupBy("circuit_id")
        .agg((F.sum("s") / F.sum("n")).alias("avg_pit_stops_per_race"))
    )
    laps = (
        t.lap_times.groupBy("race_id")
        .agg(F.sum("lap_time_ms").alias("s"), F.count("lap_time_ms").alias("n"))
        .join(races, "race_id", "inner")
        .groupBy("circuit_id")
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        .select("circuit_id", F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("avg_lap_time_ms"))
    )
    circuits = t.circuits.select("circuit_id", "circuit_name", "city", "country", "altitude")
    return (
        circuits.join(held, "circuit_id", "inner")
        .join(wins, "circuit_id", "left")
        .join(names, "top_driver_id", "left")
        .join(stops, "circuit_id", "left")
        .join(laps, "circuit_id", "left")
        .select(
            "circuit_id",
            "circuit_name",
            "city",
            "country",
            "altitude",
            "total_races_held",
            "first_race_year",
            "last_race_year",
            "most_wins_driver",
            "most_wins_count",
            "avg_pit_stops_per_race",
            "avg_lap_time_ms",
        )
    )


def gold_circuit_race_stats(t: Tables) -> DataFrame:
    """Circuit table; the mean lap time is truncated to whole milliseconds."""
    return circuit_frame(t).withColumn(
        "avg_lap_time_ms", F.col("avg_lap_time_ms").cast("bigint")
    )


# --------------------------------------------------------------------------
# current standings
# --------------------------------------------------------------------------
def gold_driver_standings_current(t: Tables) -> DataFrame:
    """Driver championship table after the latest round of the latest season."""
    last = F.broadcast(latest_race(t))
    standings = t.driver_standings.join(last, "race_id", "inner")
    team_in_race = (
        t.results.join(last.select("race_id"), "race_id", "inner")
        .groupBy("driver_id")
        .agg(F.max_by("constructor_id", F.col("result_id")).alias("constructor_id"))
    )
    teams = t.constructors.select("constructor_id", "constructor_name", "constructor_ref")
    return (
        standings.join(t.drivers, "driver_id", "inner")
        .join(team_in_race, "driver_id", "left")
        .join(teams, "constructor_id", "left")
        .select(
            F.col("position").alias("position"),
            F.col("position_text").alias("positionText"),
            F.col("driver_id").alias("driverId"),
            F.col("driver_ref").alias("driverRef"),
            F.col("code").alias("code"),
            F.col("number").alias("permanentNumber"),
            F.col("full_name").alias("fullName"),
            F.col("nationality").alias("nationality"),
            F.col("constructor_name").alias("constructorName"),
            F.col("constructor_ref").alias("constructorRef"),
            F.col("points").alias("points"),
            F.col("wins").alias("wins"),
            F.col("season_year").alias("season"),
            F.col("race_name").alias("lastRaceName"),
            F.col("race_date").alias("lastRaceDate"),
            F.col("round_number").alias("roundsCompleted"),
        )
    )


def gold_constructor_standings_current(t: Tables) -> DataFrame:
    """Constructor championship table after the latest round of the latest season."""
    last = F.broadcast(latest_race(t))
    standings = t.constructor_standings.join(last, "race_id", "inner")
    return (
        standings.join(t.constructors, "constructor_id", "inner")
        .select(
            F.col("position").alias("standingPosition"),
            F.col("position_text").alias("positionText"),
            F.col("constructor_id").alias("constructorId"),
            F.col("constructor_ref").alias("constructorRef"),
            F.col("constructor_name").alias("constructorName"),
            F.col("nationality").alias("nationality"),
            F.col("points").alias("points"),
            F.col("wins").alias("wins"),
            F.col("season_year").alias("season"),
            F.col("race_name").alias("lastRaceName"),
            F.col("race_date").alias("lastRaceDate"),
            F.col("round_number").alias("roundsCompleted"),
        )
    )


# --------------------------------------------------------------------------
# constructor profile
# --------------------------------------------------------------------------
def constructor_profile_frame(t: Tables) -> DataFrame:
    """All-time constructor profile (snake_case), championships included."""
    r = season_results(t)
    agg = r.groupBy("constructor_id").agg(
        F.min("season_year").alias("first_season_year"),
        F.max("season_year").alias("last_season_year"),
        F.count_distinct("season_year").alias("seasons_raced"),
        # typed results hold one row per result id, so counting rows counts entries
        F.count(F.lit(1)).alias("total_race_entries"),
        F.count_if(F.col("position_order") == 1).alias("total_wins"),
        F.count_if(F.col("position_order") <= 3).alias("total_podiums"),
        F.count_if(F.col("grid_position") == 1).alias("total_poles"),
        F.count_if(F.col("fastest_lap_rank") == "1").alias("total_fastest_laps"),
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("total_career_points"),
        F.count_distinct("driver_id").alias("total_drivers_fielded"),
    )
    # A title = position 1 in the constructor's last standing of the season
    # (largest round, then largest race id among the races it has a standing in).
    titles = (
        t.constructor_standings.join(
            t.races.select("race_id", "season_year", "round_number"), "race_id", "inner"
        )
        .groupBy("constructor_id", "season_year")
        .agg(F.max_by("position", F.struct("round_number", "race_id")).alias("final_position"))
        .groupBy("constructor_id")
        .agg(F.count_if(F.col("final_position") == 1).alias("constructor_championships"))
    )
    teams = t.constructors_wide.select(
        "constructor_id", "constructor_ref", F.col("constructor_name").alias("name"), "nationality",
        F.col("url").alias("wikipedia_url"),
    )
    return (
        agg.join(teams, "constructor_id", "inner")
        .join(titles, "constructor_id", "left")
        .select(
            "constructor_id",
            "constructor_ref",
            "name",
            "nationality",
            "wikipedia_url",
            "first_season_year",
            "last_season_year",
            "seasons_raced",
            "total_race_entries",
            "total_wins",
            "total_podiums",
            "total_poles",
            "total_fastest_laps",
            "total_career_points",
            F.coalesce(F.col("constructor_championships"), F.lit(0)).cast("bigint").alias(
                "constructor_championships"
            ),
            "total_drivers_fielded",
        )
    )


def gold_constructor_profile(t: Tables) -> DataFrame:
    """Per constructor all-time profile, camelCase, with championships."""
    p = constructor_profile_frame(t)
    return p.select(
        F.col("constructor_id").alias("constructorId"),
        F.col("constructor_ref").alias("constructorRef"),
        F.col("name").alias("name"),
        F.col("nationality").alias("nationality"),
        F.col("wikipedia_url").alias("wikipediaUrl"),
        F.col("first_season_year").alias("firstSeasonYear"),
        F.col("last_season_year").alias("lastSeasonYear"),
        F.col("seasons_raced").alias("seasonsRaced"),
        F.col("total_race_entries").alias("totalRaceEntries"),
        F.col("total_wins").alias("totalWins"),
        F.col("total_podiums").alias("totalPodiums"),
        F.col("total_poles").alias("totalPoles"),
        F.col("total_fastest_laps").alias("totalFastestLaps"),
        F.col("total_career_points").alias("totalCareerPoints"),
        F.col("constructor_championships").alias("constructorChampionships"),
        F.col("total_drivers_fielded").alias("totalDriversFielded"),
    )


# --------------------------------------------------------------------------
# season schedule
# --------------------------------------------------------------------------
def race_status(race_date: F.Column, as_of: dt.date) -> F.Column:
    """'completed' before ``as_of``, 'today' on it, 'upcoming' after, 'unknown' without a date."""
    day = F.lit(as_of)
    return (
        F.when(race_date.isNull(), F.lit("unknown"))
        .when(race_date < day, F.lit("completed"))
        .when(race_date == day, F.lit("today"))
        .otherwise(F.lit("upcoming"))
    )


def schedule_frame(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Calendar rows with circuit, status, sprint flag and winner labels (snake_case)."""
    races = t.races_wide
    circuits = t.circuits_wide.select(
        "circuit_id",
        "circuit_ref",
        "circuit_name",
        F.col("city").alias("circuit_location"),
        F.col("country").alias("circuit_country"),
        F.col("latitude").alias("circuit_lat"),
        F.col("longitude").alias("circuit_lng"),
        F.col("url").alias("circuit_url"),
    )
    winner = race_winner_result(t, "position_order").select(
        "race_id", F.col("driver_id").alias("winner_driver_id"),
        F.col("constructor_id").alias("winner_team_id"),
    )
    names = t.drivers.select(F.col("driver_id").alias("winner_driver_id"), F.col("full_name").alias("winner_name"))
    teams = t.constructors.select(
        F.col("constructor_id").alias("winner_team_id"),
        F.col("constructor_name").alias("winner_constructor"),
    )
    return (
        races.join(circuits, "circuit_id", "inner")
        .join(winner, "race_id", "left")
        .join(names, "winner_driver_id", "left")
        .join(teams, "winner_team_id", "left")
        .withColumn("race_status", race_status(F.col("race_date"), as_of))
    )


def gold_season_schedule(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Race calendar with session times, sprint flag, circuit, status and winner."""
    s = schedule_frame(t, as_of)
    return s.select(
        F.col("race_id").alias("raceId"),
        F.col("season_year").alias("season"),
        F.col("round_number").alias("round"),
        F.col("race_name").alias("raceName"),
        F.col("race_url").alias("raceWikiUrl"),
        F.col("race_date").alias("raceDate"),
        F.col("race_time").alias("raceTime"),
        "fp1_date", "fp1_time", "fp2_date", "fp2_time", "fp3_date", "fp3_time",
        "quali_date", "quali_time", "sprint_date", "sprint_time",
        F.col("is_sprint_weekend").alias("isSprintWeekend"),
        F.col("circuit_id").alias("circuitId"),
        F.col("circuit_ref").alias("circuitRef"),
        F.col("circuit_name").alias("circuitName"),
        F.col("circuit_location").alias("circuitLocation"),
        F.col("circuit_country").alias("circuitCountry"),
        F.col("circuit_lat").alias("circuitLat"),
        F.col("circuit_lng").alias("circuitLng"),
        F.col("circuit_url").alias("circuitWikiUrl"),
        F.col("race_status").alias("raceStatus"),
        F.col("winner_name").alias("winnerName"),
        F.col("winner_constructor").alias("winnerConstructor"),
    )


# --------------------------------------------------------------------------
# qualifying sheet
# --------------------------------------------------------------------------
def qualifying_frame(t: Tables) -> DataFrame:
    """Qualifying rows with race, driver and team labels, best time and grid slot."""
    races = t.races_wide.select(
        "race_id", "season_year", "race_name", "race_date", F.col("quali_day").alias("qualifying_date")
    )
    drivers = t.drivers.select(
        "driver_id", F.col("code").alias("driver_code"), F.col("full_name").alias("driver_name"),
        F.col("nationality").alias("driver_nationality"),
    )
    teams = t.constructors.select("constructor_id", "constructor_name")
    grid = t.results.groupBy("race_id", "driver_id").agg(
        F.min_by("grid_position", F.col("result_id")).alias("grid_position")
    )
    return (
        t.qualifying_wide.join(races, "race_id", "inner")
        .join(drivers, "driver_id", "inner")
        .join(teams, "constructor_id", "inner")
        .join(grid, ["race_id", "driver_id"], "left")
        .withColumn("best_qualifying_time", F.coalesce("q3_time", "q2_time", "q1_time"))
    )


def gold_race_qualifying(t: Tables) -> DataFrame:
    q = qualifying_frame(t)
    return q.select(
        F.col("qualify_id").alias("qualifyId"),
        F.col("race_id").alias("raceId"),
        F.col("season_year").alias("season"),
        F.col("race_name").alias("raceName"),
        F.col("race_date").alias("raceDate"),
        F.col("qualifying_date").alias("qualifyingDate"),
        F.col("qualify_position").alias("qualifyingPosition"),
        F.col("driver_number").alias("driverNumber"),
        F.col("driver_id").alias("driverId"),
        F.col("driver_code").alias("driverCode"),
        F.col("driver_name").alias("driverName"),
        F.col("driver_nationality").alias("driverNationality"),
        F.col("constructor_id").alias("constructorId"),
        F.col("constructor_name").alias("constructorName"),
        F.col("q1_time").alias("q1Time"),
        F.col("q2_time").alias("q2Time"),
        F.col("q3_time").alias("q3Time"),
        F.col("best_qualifying_time").alias("bestQualifyingTime"),
        F.col("best_session").alias("sessionReached"),
        F.col("grid_position").alias("gridPosition"),
    )


# --------------------------------------------------------------------------
# race results detail
# --------------------------------------------------------------------------
def results_detail_frame(t: Tables) -> DataFrame:
    """Every current result with race, circuit, driver, team and status labels (snake_case)."""
    races = t.races.select(
        "race_id", F.col("season_year").alias("season"), F.col("round_number").alias("round"),
        "race_name", "race_date", "circuit_id",
    )
    circuits = t.circuits.select(
        "circuit_id", "circuit_name", F.col("country").alias("circuit_country")
    )
    drivers = t.drivers.select(
        "driver_id", F.col("code").alias("driver_code"), F.col("full_name").alias("driver_name"),
        F.col("nationality").alias("driver_nationality"), F.col("number").alias("permanent_number"),
    )
    teams = t.constructors.select("constructor_id", "constructor_name")
    winner_time = (
        t.results.where(F.col("finish_position") == 1)
        .groupBy("race_id")
        .agg(F.min("race_time_ms").alias("winner_time_ms"))
    )
    status = t.status_codes.select("status_id", F.col("status").alias("status_description"))
    r = t.results_wide
    gap = F.when(
        (F.col("finish_position") == 1)
        | F.col("race_time_ms").isNull()
        | F.col("winner_time_ms").isNull(),
        F.lit(None).cast("bigint"),
    ).otherwise(F.col("race_time_ms") - F.col("winner_time_ms"))
    return (
        r.join(races, "race_id", "inner")
        .join(circuits, "circuit_id", "inner")
        .join(drivers, "driver_id", "inner")
        .join(teams, "constructor_id", "inner")
        .join(winner_time, "race_id", "left")
        .join(status, "status_id", "left")
        .select(
            "result_id", "race_id", "season", "round", "race_name", "race_date", "circuit_name",
            "circuit_country", "driver_id", "driver_code", "driver_name", "driver_nationality",
            "permanent_number", "constructor_id", "constructor_name", "grid_position",
            "finish_position", "position_text", "position_order", "points", "laps_completed",
            "race_time_ms", F.col("race_time_text").alias("race_time_formatted"),
            gap.alias("gap_to_leader_ms"), "fastest_lap_number", "fastest_lap_time",
            "fastest_lap_speed",
            F.coalesce(F.col("fastest_lap_rank") == "1", F.lit(False)).alias("is_fastest_lap"),
            "is_dnf", "status_id", "status_description",
        )
    )


_DETAIL_CAMEL = [
    ("result_id", "resultId"), ("race_id", "raceId"), ("season", "season"), ("round", "round"),
    ("race_name", "raceName"), ("race_date", "raceDate"), ("circuit_name", "circuitName"),
    ("circuit_country", "circuitCountry"), ("driver_id", "driverId"), ("driver_code", "driverCode"),
    ("driver_name", "driverName"), ("driver_nationality", "driverNationality"),
    ("permanent_number", "permanentNumber"), ("constructor_id", "constructorId"),
    ("constructor_name", "constructorName"), ("grid_position", "gridPosition"),
    ("finish_position", "finishPosition"), ("position_text", "positionText"),
    ("position_order", "positionOrder"), ("points", "points"), ("laps_completed", "lapsCompleted"),
    ("race_time_ms", "raceTimeMs"), ("race_time_formatted", "raceTimeFormatted"),
    ("gap_to_leader_ms", "gapToLeaderMs"), ("fastest_lap_number", "fastestLapNumber"),
    ("fastest_lap_time", "fastestLapTime"), ("fastest_lap_speed", "fastestLapSpeed"),
    ("is_fastest_lap", "isFastestLap"), ("is_dnf", "isDNF"), ("status_id", "statusId"),
    ("status_description", "statusDescription"),
]


def gold_race_results_detail(t: Tables) -> DataFrame:
    d = results_detail_frame(t)
    return d.select(*[F.col(a).alias(b) for a, b in _DETAIL_CAMEL])


# --------------------------------------------------------------------------
# teammate head-to-head
# --------------------------------------------------------------------------
def head_to_head_frame(t: Tables) -> DataFrame:
    """Per (driver A < driver B, constructor, season) teammate comparison counts.

    Every pair of result rows of one race and team counts, so a driver entered
    twice in a race multiplies the pairs.  To keep the self-join small even when
    one race/team group is large, identical entries are first collapsed into
    weighted rows (race, team, driver, finish, DNF, qualifying position, n); the
    join then pairs distinct entries only and multiplies their weights.
    """
    rr = season_results(t).select(
        "race_id", "season_year", "constructor_id", "driver_id", "finish_position", "is_dnf"
    )
    quali = t.qualifying.select("race_id", "driver_id", "qualify_position")
    entries = (
        rr.join(quali, ["race_id", "driver_id"], "left")
        .groupBy(
            "race_id", "season_year", "constructor_id", "driver_id",
            "finish_position", "is_dnf", "qualify_position",
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    a = entries.alias("a")
    b = entries.alias("b")
    pairs = a.join(
        b,
        (F.col("a.race_id") == F.col("b.race_id"))
        & (F.col("a.constructor_id") == F.col("b.constructor_id"))
        & (F.col("a.driver_id") < F.col("b.driver_id")),
        "inner",
    )
    weight = F.col("a.n") * F.col("b.n")
    race_valid = ~F.col("a.is_dnf") & ~F.col("b.is_dnf")
    quali_valid = F.col("a.qualify_position").isNotNull() & F.col("b.qualify_position").isNotNull()

    def weighted(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, weight).otherwise(F.lit(0)))

    counts = pairs.groupBy(
        F.col("a.driver_id").alias("driver_a_id"),
        F.col("b.driver_id").alias("driver_b_id"),
        F.col("a.constructor_id").alias("constructor_id"),
        F.col("a.season_year").alias("season"),
    ).agg(
        weighted(race_valid).alias("races_compared"),
        weighted(race_valid & (F.col("a.finish_position") < F.col("b.finish_position"))).alias(
            "driver_a_finished_ahead_count"
        ),
        weighted(race_valid & (F.col("b.finish_position") < F.col("a.finish_position"))).alias(
            "driver_b_finished_ahead_count"
        ),
        weighted(quali_valid).alias("quali_races_compared"),
        weighted(F.col("a.qualify_position") < F.col("b.qualify_position")).alias(
            "driver_a_quali_ahead_count"
        ),
        weighted(F.col("b.qualify_position") < F.col("a.qualify_position")).alias(
            "driver_b_quali_ahead_count"
        ),
    )
    team_points = season_results(t).groupBy("season_year", "constructor_id", "driver_id").agg(
        F.sum("points").alias("team_points")
    )
    pa = team_points.select(
        F.col("season_year").alias("season"), "constructor_id",
        F.col("driver_id").alias("driver_a_id"), F.col("team_points").alias("pa"),
    )
    pb = team_points.select(
        F.col("season_year").alias("season"), "constructor_id",
        F.col("driver_id").alias("driver_b_id"), F.col("team_points").alias("pb"),
    )
    da = t.drivers.select(F.col("driver_id").alias("driver_a_id"), F.col("full_name").alias("driver_a_name"))
    db = t.drivers.select(F.col("driver_id").alias("driver_b_id"), F.col("full_name").alias("driver_b_name"))
    teams = t.constructors.select("constructor_id", "constructor_name")
    return (
        counts.join(da, "driver_a_id", "inner")
        .join(db, "driver_b_id", "inner")
        .join(teams, "constructor_id", "inner")
        .join(pa, ["season", "constructor_id", "driver_a_id"], "left")
        .join(pb, ["season", "constructor_id", "driver_b_id"], "left")
        .select(
            "driver_a_id", "driver_a_name", "driver_b_id", "driver_b_name", "constructor_id",
            "constructor_name", "season", "races_compared", "driver_a_finished_ahead_count",
            "driver_b_finished_ahead_count", "quali_races_compared", "driver_a_quali_ahead_count",
            "driver_b_quali_ahead_count",
            F.coalesce(F.col("pa"), F.lit(0.0)).alias("driver_a_team_points"),
            F.coalesce(F.col("pb"), F.lit(0.0)).alias("driver_b_team_points"),
        )
    )


_H2H_CAMEL = [
    ("driver_a_id", "driverAId"), ("driver_a_name", "driverAName"), ("driver_b_id", "driverBId"),
    ("driver_b_name", "driverBName"), ("constructor_id", "constructorId"),
    ("constructor_name", "constructorName"), ("season", "season"),
    ("races_compared", "racesCompared"),
    ("driver_a_finished_ahead_count", "driverAFinishedAheadCount"),
    ("driver_b_finished_ahead_count", "driverBFinishedAheadCount"),
    ("quali_races_compared", "qualiRacesCompared"),
    ("driver_a_quali_ahead_count", "driverAQualiAheadCount"),
    ("driver_b_quali_ahead_count", "driverBQualiAheadCount"),
    ("driver_a_team_points", "driverATeamPoints"), ("driver_b_team_points", "driverBTeamPoints"),
]


def gold_head_to_head_stats(t: Tables) -> DataFrame:
    h = head_to_head_frame(t)
    return h.select(*[F.col(a).alias(b) for a, b in _H2H_CAMEL])


# Build order of the gold layer: the career table reads the season table.
GOLD_BUILDERS = {
    "gold_driver_season_stats": gold_driver_season_stats,
    "gold_constructor_season_stats": gold_constructor_season_stats,
    "gold_driver_career_stats": gold_driver_career_stats,
    "gold_circuit_race_stats": gold_circuit_race_stats,
    "gold_driver_standings_current": gold_driver_standings_current,
    "gold_constructor_profile": gold_constructor_profile,
    "gold_constructor_standings_current": gold_constructor_standings_current,
    "gold_season_schedule": gold_season_schedule,
    "gold_race_qualifying": gold_race_qualifying,
    "gold_race_results_detail": gold_race_results_detail,
    "gold_head_to_head_stats": gold_head_to_head_stats,
}
