-- Typed tables over the raw views, stated independently of the Spark code.
-- Missing text: null, blank after trimming, or the two characters \N.
-- Integers: trimmed optional sign and digits; decimals: trimmed plain decimal
-- text; dates: YYYY-MM-DD; anything else is null.
WITH
t_drivers AS (
    SELECT
        driverId AS driver_id,
        CASE WHEN driverRef IS NULL OR trim(driverRef) IN ('', '\N') THEN NULL ELSE trim(driverRef) END AS driver_ref,
        CASE WHEN forename IS NULL OR trim(forename) IN ('', '\N') OR surname IS NULL OR trim(surname) IN ('', '\N')
             THEN NULL ELSE trim(forename) || ' ' || trim(surname) END AS full_name,
        CASE WHEN forename IS NULL OR trim(forename) IN ('', '\N') THEN NULL ELSE forename END AS forename,
        CASE WHEN surname IS NULL OR trim(surname) IN ('', '\N') THEN NULL ELSE surname END AS surname,
        CASE WHEN nationality IS NULL OR trim(nationality) IN ('', '\N') THEN NULL ELSE nationality END AS nationality,
        CASE WHEN regexp_full_match(trim(dob), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(dob) AS DATE) END AS dob,
        CASE WHEN code IS NULL OR trim(code) IN ('', '\N') THEN NULL ELSE code END AS code,
        CASE WHEN number IS NULL OR trim(number) IN ('', '\N') THEN NULL ELSE number END AS number,
        CASE WHEN url IS NULL OR trim(url) IN ('', '\N') THEN NULL ELSE url END AS url
    FROM drivers
),
t_circuits AS (
    SELECT
        circuitId AS circuit_id,
        CASE WHEN circuitRef IS NULL OR trim(circuitRef) IN ('', '\N') THEN NULL ELSE circuitRef END AS circuit_ref,
        CASE WHEN name IS NULL OR trim(name) IN ('', '\N') THEN NULL ELSE name END AS circuit_name,
        CASE WHEN location IS NULL OR trim(location) IN ('', '\N') THEN NULL ELSE location END AS city,
        CASE WHEN country IS NULL OR trim(country) IN ('', '\N') THEN NULL ELSE country END AS country,
        CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(lat) AS DOUBLE) END AS latitude,
        CASE WHEN regexp_full_match(trim(lng), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(lng) AS DOUBLE) END AS longitude,
        CASE WHEN regexp_full_match(trim(alt), '[+-]?[0-9]+') THEN TRY_CAST(trim(alt) AS INTEGER) END AS altitude,
        CASE WHEN url IS NULL OR trim(url) IN ('', '\N') THEN NULL ELSE url END AS url
    FROM circuits
),
t_races AS (
    SELECT
        raceId AS race_id,
        CAST(trim(year) AS INTEGER) AS season_year,
        CAST(trim(round) AS INTEGER) AS round_number,
        circuitId AS circuit_id,
        CASE WHEN name IS NULL OR trim(name) IN ('', '\N') THEN NULL ELSE name END AS race_name,
        CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(date) AS DATE) END AS race_date,
        CASE WHEN time IS NULL OR trim(time) IN ('', '\N') THEN NULL ELSE time END AS race_time,
        CASE WHEN url IS NULL OR trim(url) IN ('', '\N') THEN NULL ELSE url END AS race_url,
        CASE WHEN fp1_date IS NULL OR trim(fp1_date) IN ('', '\N') THEN NULL ELSE fp1_date END AS fp1_date,
        CASE WHEN fp1_time IS NULL OR trim(fp1_time) IN ('', '\N') THEN NULL ELSE fp1_time END AS fp1_time,
        CASE WHEN fp2_date IS NULL OR trim(fp2_date) IN ('', '\N') THEN NULL ELSE fp2_date END AS fp2_date,
        CASE WHEN fp2_time IS NULL OR trim(fp2_time) IN ('', '\N') THEN NULL ELSE fp2_time END AS fp2_time,
        CASE WHEN fp3_date IS NULL OR trim(fp3_date) IN ('', '\N') THEN NULL ELSE fp3_date END AS fp3_date,
        CASE WHEN fp3_time IS NULL OR trim(fp3_time) IN ('', '\N') THEN NULL ELSE fp3_time END AS fp3_time,
        CASE WHEN quali_date IS NULL OR trim(quali_date) IN ('', '\N') THEN NULL ELSE quali_date END AS quali_date,
        CASE WHEN quali_time IS NULL OR trim(quali_time) IN ('', '\N') THEN NULL ELSE quali_time END AS quali_time,
        CASE WHEN sprint_date IS NULL OR trim(sprint_date) IN ('', '\N') THEN NULL ELSE sprint_date END AS sprint_date,
        CASE WHEN sprint_time IS NULL OR trim(sprint_time) IN ('', '\N') THEN NULL ELSE sprint_time END AS sprint_time,
        NOT (sprint_date IS NULL OR trim(sprint_date) IN ('', '\N')) AS is_sprint_weekend,
        CASE WHEN regexp_full_match(trim(quali_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(quali_date) AS DATE) END AS quali_day
    FROM races
),
t_constructors AS (
    SELECT
        constructorId AS constructor_id,
        CASE WHEN constructorRef IS NULL OR trim(constructorRef) IN ('', '\N') THEN NULL ELSE constructorRef END AS constructor_ref,
        CASE WHEN name IS NULL OR trim(name) IN ('', '\N') THEN NULL ELSE name END AS constructor_name,
        CASE WHEN nationality IS NULL OR trim(nationality) IN ('', '\N') THEN NULL ELSE nationality END AS nationality,
        CASE WHEN url IS NULL OR trim(url) IN ('', '\N') THEN NULL ELSE url END AS url
    FROM constructors
),
latest_results AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (
        PARTITION BY resultId
        ORDER BY ingested_at DESC NULLS LAST,
                 raceId DESC NULLS LAST, driverId DESC NULLS LAST, constructorId DESC NULLS LAST,
                 number DESC NULLS LAST, grid DESC NULLS LAST, position DESC NULLS LAST,
                 positionText DESC NULLS LAST, positionOrder DESC NULLS LAST, points DESC NULLS LAST,
                 laps DESC NULLS LAST, time DESC NULLS LAST, milliseconds DESC NULLS LAST,
                 fastestLap DESC NULLS LAST, rank DESC NULLS LAST, fastestLapTime DESC NULLS LAST,
                 fastestLapSpeed DESC NULLS LAST, statusId DESC NULLS LAST
    ) = 1
),
t_results_wide AS (
    SELECT
        resultId AS result_id,
        raceId AS race_id,
        driverId AS driver_id,
        constructorId AS constructor_id,
        CASE WHEN regexp_full_match(trim(grid), '[+-]?[0-9]+') THEN TRY_CAST(trim(grid) AS INTEGER) END AS grid_position,
        CASE WHEN regexp_full_match(trim(position), '[+-]?[0-9]+') THEN TRY_CAST(trim(position) AS INTEGER) END AS finish_position,
        CASE WHEN regexp_full_match(trim(positionOrder), '[+-]?[0-9]+') THEN TRY_CAST(trim(positionOrder) AS INTEGER) END AS position_order,
        CASE WHEN positionText IS NULL OR trim(positionText) IN ('', '\N') THEN NULL ELSE positionText END AS position_text,
        CASE WHEN regexp_full_match(trim(points), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(points) AS DOUBLE) END AS points,
        CASE WHEN regexp_full_match(trim(laps), '[+-]?[0-9]+') THEN TRY_CAST(trim(laps) AS INTEGER) END AS laps_completed,
        CASE WHEN regexp_full_match(trim(milliseconds), '[+-]?[0-9]+') THEN TRY_CAST(trim(milliseconds) AS BIGINT) END AS race_time_ms,
        CASE WHEN regexp_full_match(trim(fastestLap), '[+-]?[0-9]+') THEN TRY_CAST(trim(fastestLap) AS INTEGER) END AS fastest_lap_number,
        CASE WHEN rank IS NULL OR trim(rank) IN ('', '\N') THEN NULL ELSE rank END AS fastest_lap_rank,
        CASE WHEN fastestLapTime IS NULL OR trim(fastestLapTime) IN ('', '\N') THEN NULL ELSE fastestLapTime END AS fastest_lap_time,
        CASE WHEN regexp_full_match(trim(fastestLapSpeed), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fastestLapSpeed) AS DOUBLE) END AS fastest_lap_speed,
        coalesce(positionText IN ('R', 'D', 'E', 'W', 'F', 'N'), false) AS is_dnf,
        statusId AS status_id,
        CASE WHEN time IS NULL OR trim(time) IN ('', '\N') THEN NULL ELSE time END AS race_time_text
    FROM latest_results
),
t_results AS (
    SELECT result_id, race_id, driver_id, constructor_id, grid_position, finish_position,
           position_order, position_text, points, laps_completed, race_time_ms,
           fastest_lap_number, fastest_lap_rank, fastest_lap_time, fastest_lap_speed,
           is_dnf, status_id
    FROM t_results_wide
),
t_pit_stops AS (
    SELECT
        raceId AS race_id,
        driverId AS driver_id,
        CAST(trim(stop) AS INTEGER) AS stop_number,
        CASE WHEN regexp_full_match(trim(lap), '[+-]?[0-9]+') THEN TRY_CAST(trim(lap) AS INTEGER) END AS lap,
        CASE WHEN regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN time END AS stop_time_of_day,
        CASE WHEN regexp_full_match(trim(duration), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(duration) AS DOUBLE) END AS duration_seconds,
        CASE WHEN regexp_full_match(trim(milliseconds), '[+-]?[0-9]+') THEN TRY_CAST(trim(milliseconds) AS INTEGER) END AS duration_ms
    FROM (SELECT DISTINCT ON (raceId, driverId, stop) * FROM pit_stops)
),
t_lap_times AS (
    SELECT
        raceId AS race_id,
        driverId AS driver_id,
        CAST(trim(lap) AS INTEGER) AS lap_number,
        CASE WHEN regexp_full_match(trim(position), '[+-]?[0-9]+') THEN TRY_CAST(trim(position) AS INTEGER) END AS track_position,
        CASE WHEN time IS NULL OR trim(time) IN ('', '\N') THEN NULL ELSE time END AS lap_time,
        CASE WHEN regexp_full_match(trim(milliseconds), '[+-]?[0-9]+') THEN TRY_CAST(trim(milliseconds) AS INTEGER) END AS lap_time_ms
    FROM (SELECT DISTINCT ON (raceId, driverId, lap) * FROM lap_times)
),
t_qualifying_wide AS (
    SELECT
        qualifyId AS qualify_id,
        raceId AS race_id,
        driverId AS driver_id,
        constructorId AS constructor_id,
        CASE WHEN regexp_full_match(trim(position), '[+-]?[0-9]+') THEN TRY_CAST(trim(position) AS INTEGER) END AS qualify_position,
        CASE WHEN q1 IS NULL OR trim(q1) IN ('', '\N') THEN NULL ELSE q1 END AS q1_time,
        CASE WHEN q2 IS NULL OR trim(q2) IN ('', '\N') THEN NULL ELSE q2 END AS q2_time,
        CASE WHEN q3 IS NULL OR trim(q3) IN ('', '\N') THEN NULL ELSE q3 END AS q3_time,
        CASE WHEN number IS NULL OR trim(number) IN ('', '\N') THEN NULL ELSE number END AS driver_number
    FROM qualifying
),
t_qualifying AS (
    SELECT qualify_id, race_id, driver_id, constructor_id, qualify_position, q1_time, q2_time, q3_time,
           CASE WHEN q3_time IS NOT NULL THEN 'Q3' WHEN q2_time IS NOT NULL THEN 'Q2' ELSE 'Q1' END AS best_session,
           driver_number
    FROM t_qualifying_wide
),
t_status AS (
    SELECT statusId AS status_id, status FROM status_codes
),
t_driver_standings AS (
    SELECT
        driverStandingsId AS standings_id,
        raceId AS race_id,
        driverId AS driver_id,
        CASE WHEN regexp_full_match(trim(points), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(points) AS DOUBLE) END AS points,
        CASE WHEN regexp_full_match(trim(position), '[+-]?[0-9]+') THEN TRY_CAST(trim(position) AS INTEGER) END AS position,
        CASE WHEN positionText IS NULL OR trim(positionText) IN ('', '\N') THEN NULL ELSE positionText END AS position_text,
        CASE WHEN regexp_full_match(trim(wins), '[+-]?[0-9]+') THEN TRY_CAST(trim(wins) AS INTEGER) END AS wins
    FROM driver_standings
),
t_constructor_standings AS (
    SELECT
        constructorStandingsId AS standings_id,
        raceId AS race_id,
        constructorId AS constructor_id,
        CASE WHEN regexp_full_match(trim(points), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(points) AS DOUBLE) END AS points,
        CASE WHEN regexp_full_match(trim(position), '[+-]?[0-9]+') THEN TRY_CAST(trim(position) AS INTEGER) END AS position,
        CASE WHEN positionText IS NULL OR trim(positionText) IN ('', '\N') THEN NULL ELSE positionText END AS position_text,
        CASE WHEN regexp_full_match(trim(wins), '[+-]?[0-9]+') THEN TRY_CAST(trim(wins) AS INTEGER) END AS wins
    FROM constructor_standings
),
-- results of races on the calendar, with season, round, date and circuit
t_season_results AS (
    SELECT r.*, ra.season_year, ra.round_number, ra.race_date, ra.circuit_id
    FROM t_results r JOIN t_races ra ON r.race_id = ra.race_id
),
-- championship standing of each driver at its season's final race (largest race id)
t_final_race AS (
    SELECT season_year, max(race_id) AS race_id FROM t_races GROUP BY season_year
),
t_driver_final AS (
    SELECT s.driver_id, f.season_year, s.position AS championship_position, s.points AS championship_points
    FROM t_driver_standings s JOIN t_final_race f ON s.race_id = f.race_id
),
t_constructor_final AS (
    SELECT s.constructor_id, f.season_year, s.position AS championship_position, s.points AS championship_points
    FROM t_constructor_standings s JOIN t_final_race f ON s.race_id = f.race_id
),
t_latest_race AS (
    SELECT race_id, season_year, round_number, race_name, race_date
    FROM t_races
    ORDER BY season_year DESC, round_number DESC, race_id DESC
    LIMIT 1
)
