"""Declared schemas of the raw (bronze) layer and the keys of every table.

Raw tables arrive exactly as the source export delivers them: id columns are
64-bit integers and every other source column is unparsed text (numbers, dates
and times included).  Each table ends with ``ingested_at``, the UTC time of the
load batch that delivered the row.  Reading with these schemas (never
``inferSchema``) keeps one pass over the files and stable types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column lists per raw table, in source order: (name, is_id).  Id columns are
# bigint, all other source columns are text.
RAW_COLUMNS: dict[str, list[tuple[str, bool]]] = {
    "circuits": [
        ("circuitId", True), ("circuitRef", False), ("name", False), ("location", False),
        ("country", False), ("lat", False), ("lng", False), ("alt", False), ("url", False),
    ],
    "status_codes": [("statusId", True), ("status", False)],
    "drivers": [
        ("driverId", True), ("driverRef", False), ("number", False), ("code", False),
        ("forename", False), ("surname", False), ("dob", False), ("nationality", False),
        ("url", False),
    ],
    "constructors": [
        ("constructorId", True), ("constructorRef", False), ("name", False),
        ("nationality", False), ("url", False),
    ],
    "races": [
        ("raceId", True), ("year", False), ("round", False), ("circuitId", True),
        ("name", False), ("date", False), ("time", False), ("url", False),
        ("fp1_date", False), ("fp1_time", False), ("fp2_date", False), ("fp2_time", False),
        ("fp3_date", False), ("fp3_time", False), ("quali_date", False), ("quali_time", False),
        ("sprint_date", False), ("sprint_time", False),
    ],
    "results": [
        ("resultId", True), ("raceId", True), ("driverId", True), ("constructorId", True),
        ("number", False), ("grid", False), ("position", False), ("positionText", False),
        ("positionOrder", False), ("points", False), ("laps", False), ("time", False),
        ("milliseconds", False), ("fastestLap", False), ("rank", False),
        ("fastestLapTime", False), ("fastestLapSpeed", False), ("statusId", True),
    ],
    "qualifying": [
        ("qualifyId", True), ("raceId", True), ("driverId", True), ("constructorId", True),
        ("number", False), ("position", False), ("q1", False), ("q2", False), ("q3", False),
    ],
    "pit_stops": [
        ("raceId", True), ("driverId", True), ("stop", False), ("lap", False),
        ("time", False), ("duration", False), ("milliseconds", False),
    ],
    "lap_times": [
        ("raceId", True), ("driverId", True), ("lap", False), ("position", False),
        ("time", False), ("milliseconds", False),
    ],
    "driver_standings": [
        ("driverStandingsId", True), ("raceId", True), ("driverId", True), ("points", False),
        ("position", False), ("positionText", False), ("wins", False),
    ],
    "constructor_standings": [
        ("constructorStandingsId", True), ("raceId", True), ("constructorId", True),
        ("points", False), ("position", False), ("positionText", False), ("wins", False),
    ],
}

# Source tables that the export may also carry; loaded into bronze when present,
# never read downstream.
OPTIONAL_RAW_COLUMNS: dict[str, list[tuple[str, bool]]] = {
    "seasons": [("year", False), ("url", False)],
    "sprint_results": [
        ("resultId", True), ("raceId", True), ("driverId", True), ("constructorId", True),
        ("number", False), ("grid", False), ("position", False), ("positionText", False),
        ("positionOrder", False), ("points", False), ("laps", False), ("time", False),
        ("milliseconds", False), ("fastestLap", False), ("fastestLapTime", False),
        ("statusId", True),
    ],
    "constructor_results": [
        ("constructorResultsId", True), ("raceId", True), ("constructorId", True),
        ("points", False), ("status", False),
    ],
}
RAW_COLUMNS.update(OPTIONAL_RAW_COLUMNS)
OPTIONAL_RAW_TABLES: list[str] = list(OPTIONAL_RAW_COLUMNS)

# Load order of the raw layer: dimensions first, then facts.
RAW_TABLES: list[str] = [
    "circuits", "status_codes", "drivers", "constructors", "races", "results",
    "qualifying", "pit_stops", "lap_times", "driver_standings", "constructor_standings",
]

# Primary key of every raw table.
RAW_KEYS: dict[str, list[str]] = {
    "circuits": ["circuitId"],
    "status_codes": ["statusId"],
    "drivers": ["driverId"],
    "constructors": ["constructorId"],
    "races": ["raceId"],
    "results": ["resultId"],
    "qualifying": ["qualifyId"],
    "pit_stops": ["raceId", "driverId", "stop"],
    "lap_times": ["raceId", "driverId", "lap"],
    "driver_standings": ["driverStandingsId"],
    "constructor_standings": ["constructorStandingsId"],
}

# Foreign keys of the raw layer: (child table, child column, parent table, parent column).
RAW_FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("results", "statusId", "status_codes", "statusId"),
    ("races", "circuitId", "circuits", "circuitId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("driver_standings", "raceId", "races", "raceId"),
    ("driver_standings", "driverId", "drivers", "driverId"),
    ("constructor_standings", "raceId", "races", "raceId"),
    ("constructor_standings", "constructorId", "constructors", "constructorId"),
]


def schema_mismatch(actual: T.StructType, declared_ddl: str) -> list[str]:
    """Differences between a DataFrame schema and a declared flat DDL schema
    (``name type, name type, ...``): names, order and types must match."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [tuple(part.split()) for part in declared_ddl.split(", ")]
    if got == want:
        return []
    return [f"expected {want}", f"got {got}"]


def raw_schema(table: str, with_ingested_at: bool = True) -> T.StructType:
    """StructType of a raw table: ids bigint, other source fields string."""
    fields = [
        T.StructField(name, T.LongType() if is_id else T.StringType(), True)
        for name, is_id in RAW_COLUMNS[table]
    ]
    if with_ingested_at:
        fields.append(T.StructField("ingested_at", T.TimestampType(), True))
    return T.StructType(fields)


# Typed (silver) tables: output schema as DDL strings and primary keys.
SILVER_SCHEMAS: dict[str, str] = {
    "silver_drivers": (
        "driver_id bigint, driver_ref string, full_name string, forename string, surname string, "
        "nationality string, dob date, code string, number string"
    ),
    "silver_circuits": (
        "circuit_id bigint, circuit_ref string, circuit_name string, city string, country string, "
        "latitude double, longitude double, altitude int"
    ),
    "silver_races": (
        "race_id bigint, season_year int, round_number int, circuit_id bigint, race_name string, "
        "race_date date"
    ),
    "silver_constructors": (
        "constructor_id bigint, constructor_ref string, constructor_name string, nationality string"
    ),
    "silver_race_results": (
        "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, "
        "grid_position int, finish_position int, position_order int, position_text string, "
        "points double, laps_completed int, race_time_ms bigint, fastest_lap_number int, "
        "fastest_lap_rank string, fastest_lap_time string, fastest_lap_speed double, "
        "is_dnf boolean, status_id bigint"
    ),
    "silver_pit_stops": (
        "race_id bigint, driver_id bigint, stop_number int, lap int, stop_time_of_day string, "
        "duration_seconds double, duration_ms int"
    ),
    "silver_lap_times": (
        "race_id bigint, driver_id bigint, lap_number int, track_position int, lap_time string, "
        "lap_time_ms int"
    ),
    "silver_qualifying": (
        "qualify_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, "
        "qualify_position int, q1_time string, q2_time string, q3_time string, best_session string"
    ),
}

# Serving (gold) tables: output schema as DDL strings.
GOLD_SCHEMAS: dict[str, str] = {
    "gold_driver_season_stats": (
        "driver_id bigint, season_year int, full_name string, nationality string, constructor_name "
        "string, races_entered bigint, wins bigint, podiums bigint, poles bigint, dnfs bigint, "
        "points_scored decimal(10,2), avg_finish_position double, avg_grid_position double, "
        "fastest_laps bigint, championship_position int, championship_points decimal(10,2)"
    ),
    "gold_constructor_season_stats": (
        "constructor_id bigint, season_year int, constructor_name string, nationality string, "
        "races_entered bigint, wins bigint, podiums bigint, poles bigint, dnfs bigint, points_scored "
        "double, drivers_used bigint, championship_position int, championship_points double"
    ),
    "gold_driver_career_stats": (
        "driver_id bigint, full_name string, nationality string, career_start_year int, "
        "career_end_year int, seasons_active bigint, total_races bigint, total_wins bigint, "
        "total_podiums bigint, total_poles bigint, total_dnfs bigint, total_points decimal(20,2), "
        "win_rate_pct double, podium_rate_pct double, avg_finish_position double, championships "
        "bigint"
    ),
    "gold_circuit_race_stats": (
        "circuit_id bigint, circuit_name string, city string, country string, altitude int, "
        "total_races_held bigint, first_race_year int, last_race_year int, most_wins_driver string, "
        "most_wins_count bigint, avg_pit_stops_per_race double, avg_lap_time_ms bigint"
    ),
    "gold_driver_standings_current": (
        "position int, positionText string, driverId bigint, driverRef string, code string, "
        "permanentNumber string, fullName string, nationality string, constructorName string, "
        "constructorRef string, points double, wins int, season int, lastRaceName string, "
        "lastRaceDate date, roundsCompleted int"
    ),
    "gold_constructor_profile": (
        "constructorId bigint, constructorRef string, name string, nationality string, wikipediaUrl "
        "string, firstSeasonYear int, lastSeasonYear int, seasonsRaced bigint, totalRaceEntries "
        "bigint, totalWins bigint, totalPodiums bigint, totalPoles bigint, totalFastestLaps bigint, "
        "totalCareerPoints double, constructorChampionships bigint, totalDriversFielded bigint"
    ),
    "gold_constructor_standings_current": (
        "standingPosition int, positionText string, constructorId bigint, constructorRef string, "
        "constructorName string, nationality string, points double, wins int, season int, "
        "lastRaceName string, lastRaceDate date, roundsCompleted int"
    ),
    "gold_season_schedule": (
        "raceId bigint, season int, round int, raceName string, raceWikiUrl string, raceDate date, "
        "raceTime string, fp1_date string, fp1_time string, fp2_date string, fp2_time string, "
        "fp3_date string, fp3_time string, quali_date string, quali_time string, sprint_date string, "
        "sprint_time string, isSprintWeekend boolean, circuitId bigint, circuitRef string, "
        "circuitName string, circuitLocation string, circuitCountry string, circuitLat double, "
        "circuitLng double, circuitWikiUrl string, raceStatus string, winnerName string, "
        "winnerConstructor string"
    ),
    "gold_race_qualifying": (
        "qualifyId bigint, raceId bigint, season int, raceName string, raceDate date, qualifyingDate "
        "date, qualifyingPosition int, driverNumber string, driverId bigint, driverCode string, "
        "driverName string, driverNationality string, constructorId bigint, constructorName string, "
        "q1Time string, q2Time string, q3Time string, bestQualifyingTime string, sessionReached "
        "string, gridPosition int"
    ),
    "gold_race_results_detail": (
        "resultId bigint, raceId bigint, season int, round int, raceName string, raceDate date, "
        "circuitName string, circuitCountry string, driverId bigint, driverCode string, driverName "
        "string, driverNationality string, permanentNumber string, constructorId bigint, "
        "constructorName string, gridPosition int, finishPosition int, positionText string, "
        "positionOrder int, points double, lapsCompleted int, raceTimeMs bigint, raceTimeFormatted "
        "string, gapToLeaderMs bigint, fastestLapNumber int, fastestLapTime string, fastestLapSpeed "
        "double, isFastestLap boolean, isDNF boolean, statusId bigint, statusDescription string"
    ),
    "gold_head_to_head_stats": (
        "driverAId bigint, driverAName string, driverBId bigint, driverBName string, constructorId "
        "bigint, constructorName string, season int, racesCompared bigint, driverAFinishedAheadCount "
        "bigint, driverBFinishedAheadCount bigint, qualiRacesCompared bigint, driverAQualiAheadCount "
        "bigint, driverBQualiAheadCount bigint, driverATeamPoints double, driverBTeamPoints double"
    ),
}

SILVER_KEYS: dict[str, list[str]] = {
    "silver_drivers": ["driver_id"],
    "silver_circuits": ["circuit_id"],
    "silver_races": ["race_id"],
    "silver_constructors": ["constructor_id"],
    "silver_race_results": ["result_id"],
    "silver_pit_stops": ["race_id", "driver_id", "stop_number"],
    "silver_lap_times": ["race_id", "driver_id", "lap_number"],
    "silver_qualifying": ["qualify_id"],
}

GOLD_KEYS: dict[str, list[str]] = {
    "gold_driver_season_stats": ["driver_id", "season_year"],
    "gold_constructor_season_stats": ["constructor_id", "season_year"],
    "gold_driver_career_stats": ["driver_id"],
    "gold_circuit_race_stats": ["circuit_id"],
    "gold_driver_standings_current": ["driverId"],
    "gold_constructor_profile": ["constructorId"],
    "gold_constructor_standings_current": ["constructorId"],
    "gold_season_schedule": ["raceId"],
    "gold_race_qualifying": ["qualifyId"],
    "gold_race_results_detail": ["resultId"],
    "gold_head_to_head_stats": ["driverAId", "driverBId", "constructorId", "season"],
}

# Columns of the serving tables, beside the keys, without which a row isn't published.
GOLD_REQUIRED: dict[str, list[str]] = {
    "gold_driver_season_stats": ["full_name"],
    "gold_constructor_season_stats": ["constructor_name"],
    "gold_driver_career_stats": ["full_name"],
    "gold_circuit_race_stats": [],
    "gold_driver_standings_current": ["position", "fullName"],
    "gold_constructor_profile": ["constructorRef", "name"],
    "gold_constructor_standings_current": ["standingPosition", "constructorName"],
    "gold_season_schedule": ["raceName"],
    "gold_race_qualifying": ["raceName", "qualifyingPosition", "driverName", "constructorName"],
    "gold_race_results_detail": ["raceName", "driverName", "constructorName"],
    "gold_head_to_head_stats": ["driverAName", "driverBName", "constructorName"],
}

# Columns of the typed layer that must never be null.
SILVER_REQUIRED: list[tuple[str, str]] = [
    ("silver_drivers", "full_name"),
    ("silver_races", "season_year"),
    ("silver_races", "round_number"),
    ("silver_races", "circuit_id"),
    ("silver_race_results", "race_id"),
    ("silver_race_results", "driver_id"),
    ("silver_race_results", "constructor_id"),
    ("silver_race_results", "is_dnf"),
    ("silver_qualifying", "race_id"),
    ("silver_qualifying", "driver_id"),
    ("silver_qualifying", "constructor_id"),
    ("silver_qualifying", "best_session"),
]

# Values that positionText takes when a car did not finish (retired,
# disqualified, excluded, withdrawn, failed to qualify, not classified).
DNF_POSITION_TEXTS: list[str] = ["R", "D", "E", "W", "F", "N"]

# Qualifying sessions a driver can reach.
QUALIFYING_SESSIONS: list[str] = ["Q1", "Q2", "Q3"]
