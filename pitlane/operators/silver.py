"""Typing of the raw layer into the silver star schema.

Each function takes a raw DataFrame (declared raw schema) and returns the
typed table.  Results are de-duplicated on the raw rows first (latest delivery
per result id) and typed after.  Lap and pit rows are typed where they are
read and then de-duplicated in the task of their race.  The ``*_wide`` variants
keep a few extra source columns (URLs, session times) that the serving layer
labels rows with; the silver tables themselves carry exactly the declared columns.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pitlane.functions import parse as P
from pitlane.schemas import DNF_POSITION_TEXTS

#: Laps or pit stops that one task is dealt; sorting as many laps takes about 200 MB.
ROWS_A_TASK = 1_000_000


def drivers_wide(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("driverId").alias("driver_id"),
        P.trimmed_text("driverRef").alias("driver_ref"),
        P.full_name("forename", "surname").alias("full_name"),
        P.text("forename").alias("forename"),
        P.text("surname").alias("surname"),
        P.text("nationality").alias("nationality"),
        P.to_date("dob").alias("dob"),
        P.text("code").alias("code"),
        P.text("number").alias("number"),
        P.text("url").alias("url"),
    )


def silver_drivers(raw: DataFrame) -> DataFrame:
    """One typed row per driver; ``full_name`` = trimmed forename + ' ' + trimmed surname."""
    return drivers_wide(raw).drop("url")


def circuits_wide(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("circuitId").alias("circuit_id"),
        P.text("circuitRef").alias("circuit_ref"),
        P.text("name").alias("circuit_name"),
        P.text("location").alias("city"),
        P.text("country").alias("country"),
        P.to_double("lat").alias("latitude"),
        P.to_double("lng").alias("longitude"),
        P.to_int("alt").alias("altitude"),
        P.text("url").alias("url"),
    )


def silver_circuits(raw: DataFrame) -> DataFrame:
    """Typed circuits: renamed columns, numeric coordinates and altitude."""
    return circuits_wide(raw).drop("url")


_SESSION_COLUMNS = [
    "fp1_date", "fp1_time", "fp2_date", "fp2_time", "fp3_date", "fp3_time",
    "quali_date", "quali_time", "sprint_date", "sprint_time",
]


def races_wide(raw: DataFrame) -> DataFrame:
    """Typed races plus calendar text columns (race time, URL, session slots)."""
    return raw.select(
        F.col("raceId").alias("race_id"),
        P.strict_int("year", "season year in races").alias("season_year"),
        P.strict_int("round", "round in races").alias("round_number"),
        F.col("circuitId").alias("circuit_id"),
        P.text("name").alias("race_name"),
        P.to_date("date").alias("race_date"),
        P.text("time").alias("race_time"),
        P.text("url").alias("race_url"),
        *[P.text(c).alias(c) for c in _SESSION_COLUMNS],
        P.present_flag("sprint_date").alias("is_sprint_weekend"),
        P.to_date("quali_date").alias("quali_day"),
    )


def silver_races(raw: DataFrame) -> DataFrame:
    """Typed races; an unparsable season or round fails the job."""
    return races_wide(raw).select(
        "race_id", "season_year", "round_number", "circuit_id", "race_name", "race_date"
    )


def constructors_wide(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("constructorId").alias("constructor_id"),
        P.text("constructorRef").alias("constructor_ref"),
        P.text("name").alias("constructor_name"),
        P.text("nationality").alias("nationality"),
        P.text("url").alias("url"),
    )


def silver_constructors(raw: DataFrame) -> DataFrame:
    """One typed row per constructor."""
    return constructors_wide(raw).drop("url")


def latest_delivery(raw: DataFrame, *keys: str, order_col: str = "ingested_at") -> DataFrame:
    """Keep, per ``keys``, the row with the latest ``order_col`` (null counts as oldest).

    Exact repeats collapse into one row.  Between differing rows with the same
    time, the one placed last in the last file stays, so only the columns that a
    query uses are read.  Rows that don't come from files are ordered by their own
    columns instead (descending, nulls last).  Spark plans the rank-1 filter as a
    window group limit, which also trims rows before the shuffle, so a key delivered
    many times does not overload one task.
    """
    place = ["_metadata.file_path", "_metadata.row_index"]
    try:
        placed = raw.select("*", F.struct(*place).alias("_place"))
        ties = [F.col("_place").desc()]
    except AnalysisException:  # no file behind these rows
        placed = raw
        ties = [F.col(c).desc_nulls_last() for c in raw.columns if c not in (*keys, order_col)]
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last(), *ties)
    return placed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*raw.columns)


def type_results(raw: DataFrame) -> DataFrame:
    """Typing of result rows (no deduplication); keeps ``ingested_at`` and ``time``."""
    return raw.select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        P.to_int("grid").alias("grid_position"),
        P.to_int("position").alias("finish_position"),
        P.to_int("positionOrder").alias("position_order"),
        P.text("positionText").alias("position_text"),
        P.to_double("points").alias("points"),
        P.to_int("laps").alias("laps_completed"),
        P.to_int("milliseconds", "bigint").alias("race_time_ms"),
        P.to_int("fastestLap").alias("fastest_lap_number"),
        P.text("rank").alias("fastest_lap_rank"),
        P.text("fastestLapTime").alias("fastest_lap_time"),
        P.to_double("fastestLapSpeed").alias("fastest_lap_speed"),
        F.coalesce(F.col("positionText").isin(DNF_POSITION_TEXTS), F.lit(False)).alias("is_dnf"),
        F.col("statusId").alias("status_id"),
        P.text("number").alias("car_number"),
        P.text("time").alias("race_time_text"),
        F.col("ingested_at"),
    )


SILVER_RESULT_COLUMNS = [
    "result_id", "race_id", "driver_id", "constructor_id", "grid_position", "finish_position",
    "position_order", "position_text", "points", "laps_completed", "race_time_ms",
    "fastest_lap_number", "fastest_lap_rank", "fastest_lap_time", "fastest_lap_speed",
    "is_dnf", "status_id",
]


def results_wide(raw: DataFrame) -> DataFrame:
    """Current typed row per result id, with the race-time text kept for labels."""
    return type_results(latest_delivery(raw, "resultId"))


def silver_race_results(raw: DataFrame) -> DataFrame:
    """One current row per result id (latest delivery), typed, with the DNF flag."""
    return results_wide(raw).select(*SILVER_RESULT_COLUMNS)


def one_row_per_key(typed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per typed key for tables whose key-equal rows are copies.

    The source delivers some lap and pit rows twice; rows equal on the key are
    full copies, so ``max`` of each value column returns that row's value.
    Written column by column (rather than ``dropDuplicates``), Catalyst prunes
    the value columns a query does not use.  The key stays unique even if a copy
    ever differed.

    Nearly every row has a key of its own, so a hash aggregation would hold the
    whole partition, once per step.  Windows read sorted rows instead, and later
    windows over the first key columns need no sort of their own.
    """
    values = [c for c in typed.columns if c not in keys]
    copies = Window.partitionBy(*keys).orderBy(keys[-1])  # copies are peers, so each maximum is over all of them
    return typed.select(*keys, *(F.max(c).over(copies).alias(c) for c in values), F.row_number().over(copies).alias("copy")).where("copy = 1").select(*typed.columns)


def silver_pit_stops(raw: DataFrame) -> DataFrame:
    """One typed row per (race, driver, stop); an unparsable stop number fails the job."""
    typed = by_race(raw).select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        P.strict_int("stop", "stop number in pit_stops").alias("stop_number"),
        P.to_int("lap").alias("lap"),
        P.time_of_day("time").alias("stop_time_of_day"),
        P.to_double("duration").alias("duration_seconds"),
        P.to_int("milliseconds").alias("duration_ms"),
    )
    return one_row_per_key(typed, ["race_id", "driver_id", "stop_number"])


def race_tasks(raw: DataFrame) -> int:
    """How many tasks rows are dealt to by race: ``spark.sql.shuffle.partitions``, or more
    where these would hold over ROWS_A_TASK each.

    Rows are counted, since the size of packed files says little about them.
    """
    return max(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(raw.count() / ROWS_A_TASK))


def by_race(raw: DataFrame) -> DataFrame:
    """Rows dealt by race before they are typed.

    A race stays small while their number grows, so this one shuffle spreads the typing
    and serves every later grouping or window within a race.  The number of tasks is given
    outright and grows with the rows, so that a task's share doesn't.  Left to itself, Spark
    merges tasks by the packed size of their rows, which take some ten times as much memory
    once they are unpacked and sorted.
    """
    return raw.repartition(race_tasks(raw), "raceId")


def typed_lap_rows(raw: DataFrame) -> DataFrame:
    """Typed lap rows as delivered, repeated copies included.

    Queries that only take minima or maxima per group give the same answer with
    or without the copies, so they read these rows where they lie, without a shuffle.
    """
    return raw.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        P.strict_int("lap", "lap number in lap_times").alias("lap_number"),
        P.to_int("position").alias("track_position"),
        P.text("time").alias("lap_time"),
        P.to_int("milliseconds").alias("lap_time_ms"),
    )


def silver_lap_times(raw: DataFrame) -> DataFrame:
    """One typed row per (race, driver, lap); an unparsable lap number fails the job.

    Copies of a lap are in the task of their race and collapse there.
    """
    return one_row_per_key(typed_lap_rows(by_race(raw)), ["race_id", "driver_id", "lap_number"])


def qualifying_wide(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        P.to_int("position").alias("qualify_position"),
        P.text("q1").alias("q1_time"),
        P.text("q2").alias("q2_time"),
        P.text("q3").alias("q3_time"),
        F.when(P.is_present("q3"), F.lit("Q3"))
        .when(P.is_present("q2"), F.lit("Q2"))
        .otherwise(F.lit("Q1"))
        .alias("best_session"),
        P.text("number").alias("driver_number"),
    )


def silver_qualifying(raw: DataFrame) -> DataFrame:
    """Typed qualifying rows with the last session reached (never null)."""
    return qualifying_wide(raw).drop("driver_number")


def status_codes(raw: DataFrame) -> DataFrame:
    """Status texts as given (trailing blanks kept)."""
    return raw.select(F.col("statusId").alias("status_id"), F.col("status").alias("status"))


def driver_standings(raw: DataFrame) -> DataFrame:
    """Typed driver championship rows."""
    return raw.select(
        F.col("driverStandingsId").alias("standings_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        P.to_double("points").alias("points"),
        P.to_int("position").alias("position"),
        P.text("positionText").alias("position_text"),
        P.to_int("wins").alias("wins"),
    )


def constructor_standings(raw: DataFrame) -> DataFrame:
    """Typed constructor championship rows."""
    return raw.select(
        F.col("constructorStandingsId").alias("standings_id"),
        F.col("raceId").alias("race_id"),
        F.col("constructorId").alias("constructor_id"),
        P.to_double("points").alias("points"),
        P.to_int("position").alias("position"),
        P.text("positionText").alias("position_text"),
        P.to_int("wins").alias("wins"),
    )


SILVER_BUILDERS = {
    "silver_drivers": ("drivers", silver_drivers),
    "silver_circuits": ("circuits", silver_circuits),
    "silver_races": ("races", silver_races),
    "silver_constructors": ("constructors", silver_constructors),
    "silver_race_results": ("results", silver_race_results),
    "silver_pit_stops": ("pit_stops", silver_pit_stops),
    "silver_lap_times": ("lap_times", silver_lap_times),
    "silver_qualifying": ("qualifying", silver_qualifying),
}
