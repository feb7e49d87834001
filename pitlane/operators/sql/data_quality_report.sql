WITH pk AS (
    SELECT 'circuits' AS t, count(*) AS n FROM (SELECT circuitId FROM circuits GROUP BY circuitId HAVING count(*) > 1 OR circuitId IS NULL)
    UNION ALL SELECT 'status_codes', count(*) FROM (SELECT statusId FROM status_codes GROUP BY statusId HAVING count(*) > 1 OR statusId IS NULL)
    UNION ALL SELECT 'drivers', count(*) FROM (SELECT driverId FROM drivers GROUP BY driverId HAVING count(*) > 1 OR driverId IS NULL)
    UNION ALL SELECT 'constructors', count(*) FROM (SELECT constructorId FROM constructors GROUP BY constructorId HAVING count(*) > 1 OR constructorId IS NULL)
    UNION ALL SELECT 'races', count(*) FROM (SELECT raceId FROM races GROUP BY raceId HAVING count(*) > 1 OR raceId IS NULL)
    UNION ALL SELECT 'results', count(*) FROM (SELECT resultId FROM results GROUP BY resultId HAVING count(*) > 1 OR resultId IS NULL)
    UNION ALL SELECT 'qualifying', count(*) FROM (SELECT qualifyId FROM qualifying GROUP BY qualifyId HAVING count(*) > 1 OR qualifyId IS NULL)
    UNION ALL SELECT 'pit_stops', count(*) FROM (SELECT raceId, driverId, stop FROM pit_stops GROUP BY ALL HAVING count(*) > 1 OR raceId IS NULL OR driverId IS NULL OR stop IS NULL)
    UNION ALL SELECT 'lap_times', count(*) FROM (SELECT raceId, driverId, lap FROM lap_times GROUP BY ALL HAVING count(*) > 1 OR raceId IS NULL OR driverId IS NULL OR lap IS NULL)
    UNION ALL SELECT 'driver_standings', count(*) FROM (SELECT driverStandingsId FROM driver_standings GROUP BY ALL HAVING count(*) > 1 OR driverStandingsId IS NULL)
    UNION ALL SELECT 'constructor_standings', count(*) FROM (SELECT constructorStandingsId FROM constructor_standings GROUP BY ALL HAVING count(*) > 1 OR constructorStandingsId IS NULL)
)
SELECT 'pk' AS check_kind, t AS table_name, 'key' AS column_name, n AS violations FROM pk WHERE n > 0
UNION ALL
SELECT 'not_null', tbl, col, n FROM (
    SELECT 'silver_drivers' AS tbl, 'full_name' AS col, count(*) FILTER (WHERE full_name IS NULL) AS n FROM t_drivers
    UNION ALL SELECT 'silver_races', 'season_year', count(*) FILTER (WHERE season_year IS NULL) FROM t_races
    UNION ALL SELECT 'silver_races', 'round_number', count(*) FILTER (WHERE round_number IS NULL) FROM t_races
    UNION ALL SELECT 'silver_races', 'circuit_id', count(*) FILTER (WHERE circuit_id IS NULL) FROM t_races
    UNION ALL SELECT 'silver_race_results', 'race_id', count(*) FILTER (WHERE race_id IS NULL) FROM t_results
    UNION ALL SELECT 'silver_race_results', 'driver_id', count(*) FILTER (WHERE driver_id IS NULL) FROM t_results
    UNION ALL SELECT 'silver_race_results', 'constructor_id', count(*) FILTER (WHERE constructor_id IS NULL) FROM t_results
    UNION ALL SELECT 'silver_race_results', 'is_dnf', count(*) FILTER (WHERE is_dnf IS NULL) FROM t_results
    UNION ALL SELECT 'silver_qualifying', 'race_id', count(*) FILTER (WHERE race_id IS NULL) FROM t_qualifying
    UNION ALL SELECT 'silver_qualifying', 'driver_id', count(*) FILTER (WHERE driver_id IS NULL) FROM t_qualifying
    UNION ALL SELECT 'silver_qualifying', 'constructor_id', count(*) FILTER (WHERE constructor_id IS NULL) FROM t_qualifying
    UNION ALL SELECT 'silver_qualifying', 'best_session', count(*) FILTER (WHERE best_session IS NULL) FROM t_qualifying
)
UNION ALL
SELECT 'check', 'head_to_head_driver_order', 'check', count(*) FILTER (WHERE driver_a_id >= driver_b_id) FROM v_head_to_head
UNION ALL
SELECT 'check', 'best_session_domain', 'check', count(*) FILTER (WHERE best_session IS NULL OR best_session NOT IN ('Q1', 'Q2', 'Q3')) FROM t_qualifying
UNION ALL
SELECT 'ri', c, col, n FROM (
    SELECT 'results' AS c, 'raceId' AS col, count(*) FILTER (WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races)) AS n FROM results
    UNION ALL SELECT 'results', 'driverId', count(*) FILTER (WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers)) FROM results
    UNION ALL SELECT 'results', 'constructorId', count(*) FILTER (WHERE constructorId IS NOT NULL AND constructorId NOT IN (SELECT constructorId FROM constructors)) FROM results
    UNION ALL SELECT 'results', 'statusId', count(*) FILTER (WHERE statusId IS NOT NULL AND statusId NOT IN (SELECT statusId FROM status_codes)) FROM results
    UNION ALL SELECT 'races', 'circuitId', count(*) FILTER (WHERE circuitId IS NOT NULL AND circuitId NOT IN (SELECT circuitId FROM circuits)) FROM races
    UNION ALL SELECT 'qualifying', 'raceId', count(*) FILTER (WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races)) FROM qualifying
    UNION ALL SELECT 'qualifying', 'driverId', count(*) FILTER (WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers)) FROM qualifying
    UNION ALL SELECT 'qualifying', 'constructorId', count(*) FILTER (WHERE constructorId IS NOT NULL AND constructorId NOT IN (SELECT constructorId FROM constructors)) FROM qualifying
    UNION ALL SELECT 'pit_stops', 'raceId', count(*) FILTER (WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races)) FROM pit_stops
    UNION ALL SELECT 'pit_stops', 'driverId', count(*) FILTER (WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers)) FROM pit_stops
    UNION ALL SELECT 'lap_times', 'raceId', count(*) FILTER (WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races)) FROM lap_times
    UNION ALL SELECT 'lap_times', 'driverId', count(*) FILTER (WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers)) FROM lap_times
    UNION ALL SELECT 'driver_standings', 'raceId', count(*) FILTER (WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races)) FROM driver_standings
    UNION ALL SELECT 'driver_standings', 'driverId', count(*) FILTER (WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers)) FROM driver_standings
    UNION ALL SELECT 'constructor_standings', 'raceId', count(*) FILTER (WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races)) FROM constructor_standings
    UNION ALL SELECT 'constructor_standings', 'constructorId', count(*) FILTER (WHERE constructorId IS NOT NULL AND constructorId NOT IN (SELECT constructorId FROM constructors)) FROM constructor_standings
)
UNION ALL
SELECT 'cast', table_name, column_name, failures FROM (
    SELECT 'drivers' AS table_name, 'dob' AS column_name,
           count(*) FILTER (WHERE NOT (dob IS NULL OR trim(dob) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(dob), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(dob) AS DATE) END) IS NULL) AS failures
    FROM drivers
    UNION ALL SELECT 'circuits', 'lat', count(*) FILTER (WHERE NOT (lat IS NULL OR trim(lat) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(lat) AS DOUBLE) END) IS NULL) FROM circuits
    UNION ALL SELECT 'circuits', 'lng', count(*) FILTER (WHERE NOT (lng IS NULL OR trim(lng) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(lng), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(lng) AS DOUBLE) END) IS NULL) FROM circuits
    UNION ALL SELECT 'circuits', 'alt', count(*) FILTER (WHERE NOT (alt IS NULL OR trim(alt) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(alt), '[+-]?[0-9]+') THEN TRY_CAST(trim(alt) AS INTEGER) END) IS NULL) FROM circuits
    UNION ALL SELECT 'races', 'date', count(*) FILTER (WHERE NOT (date IS NULL OR trim(date) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(date) AS DATE) END) IS NULL) FROM races
    UNION ALL SELECT 'results', 'grid', count(*) FILTER (WHERE NOT (grid IS NULL OR trim(grid) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(grid), '[+-]?[0-9]+') THEN TRY_CAST(trim(grid) AS INTEGER) END) IS NULL) FROM results
    UNION ALL SELECT 'results', 'position', count(*) FILTER (WHERE NOT (position IS NULL OR trim(position) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(position), '[+-]?[0-9]+') THEN TRY_CAST(trim(position) AS INTEGER) END) IS NULL) FROM results
    UNION ALL SELECT 'results', 'positionOrder', count(*) FILTER (WHERE NOT (positionOrder IS NULL OR trim(positionOrder) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(positionOrder), '[+-]?[0-9]+') THEN TRY_CAST(trim(positionOrder) AS INTEGER) END) IS NULL) FROM results
    UNION ALL SELECT 'results', 'laps', count(*) FILTER (WHERE NOT (laps IS NULL OR trim(laps) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(laps), '[+-]?[0-9]+') THEN TRY_CAST(trim(laps) AS INTEGER) END) IS NULL) FROM results
    UNION ALL SELECT 'results', 'fastestLap', count(*) FILTER (WHERE NOT (fastestLap IS NULL OR trim(fastestLap) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(fastestLap), '[+-]?[0-9]+') THEN TRY_CAST(trim(fastestLap) AS INTEGER) END) IS NULL) FROM results
    UNION ALL SELECT 'results', 'milliseconds', count(*) FILTER (WHERE NOT (milliseconds IS NULL OR trim(milliseconds) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(milliseconds), '[+-]?[0-9]+') THEN TRY_CAST(trim(milliseconds) AS BIGINT) END) IS NULL) FROM results
    UNION ALL SELECT 'results', 'points', count(*) FILTER (WHERE NOT (points IS NULL OR trim(points) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(points), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(points) AS DOUBLE) END) IS NULL) FROM results
    UNION ALL SELECT 'results', 'fastestLapSpeed', count(*) FILTER (WHERE NOT (fastestLapSpeed IS NULL OR trim(fastestLapSpeed) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(fastestLapSpeed), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fastestLapSpeed) AS DOUBLE) END) IS NULL) FROM results
    UNION ALL SELECT 'pit_stops', 'lap', count(*) FILTER (WHERE NOT (lap IS NULL OR trim(lap) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(lap), '[+-]?[0-9]+') THEN TRY_CAST(trim(lap) AS INTEGER) END) IS NULL) FROM pit_stops
    UNION ALL SELECT 'pit_stops', 'milliseconds', count(*) FILTER (WHERE NOT (milliseconds IS NULL OR trim(milliseconds) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(milliseconds), '[+-]?[0-9]+') THEN TRY_CAST(trim(milliseconds) AS INTEGER) END) IS NULL) FROM pit_stops
    UNION ALL SELECT 'pit_stops', 'duration', count(*) FILTER (WHERE NOT (duration IS NULL OR trim(duration) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(duration), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(duration) AS DOUBLE) END) IS NULL) FROM pit_stops
    UNION ALL SELECT 'lap_times', 'position', count(*) FILTER (WHERE NOT (position IS NULL OR trim(position) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(position), '[+-]?[0-9]+') THEN TRY_CAST(trim(position) AS INTEGER) END) IS NULL) FROM lap_times
    UNION ALL SELECT 'lap_times', 'milliseconds', count(*) FILTER (WHERE NOT (milliseconds IS NULL OR trim(milliseconds) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(milliseconds), '[+-]?[0-9]+') THEN TRY_CAST(trim(milliseconds) AS INTEGER) END) IS NULL) FROM lap_times
    UNION ALL SELECT 'qualifying', 'position', count(*) FILTER (WHERE NOT (position IS NULL OR trim(position) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(position), '[+-]?[0-9]+') THEN TRY_CAST(trim(position) AS INTEGER) END) IS NULL) FROM qualifying
)
