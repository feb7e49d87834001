SELECT 'drivers' AS table_name, 'dob' AS column_name, count(*) FILTER (WHERE NOT (dob IS NULL OR trim(dob) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(dob), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(dob) AS DATE) END) IS NULL) AS failures FROM drivers
UNION ALL
SELECT 'circuits' AS table_name, 'lat' AS column_name, count(*) FILTER (WHERE NOT (lat IS NULL OR trim(lat) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(lat) AS DOUBLE) END) IS NULL) AS failures FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'lng' AS column_name, count(*) FILTER (WHERE NOT (lng IS NULL OR trim(lng) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(lng), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(lng) AS DOUBLE) END) IS NULL) AS failures FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'alt' AS column_name, count(*) FILTER (WHERE NOT (alt IS NULL OR trim(alt) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(alt), '[+-]?[0-9]+') THEN TRY_CAST(trim(alt) AS INTEGER) END) IS NULL) AS failures FROM circuits
UNION ALL
SELECT 'races' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE NOT (date IS NULL OR trim(date) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(date) AS DATE) END) IS NULL) AS failures FROM races
UNION ALL
SELECT 'results' AS table_name, 'grid' AS column_name, count(*) FILTER (WHERE NOT (grid IS NULL OR trim(grid) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(grid), '[+-]?[0-9]+') THEN TRY_CAST(trim(grid) AS INTEGER) END) IS NULL) AS failures FROM results
UNION ALL
SELECT 'results' AS table_name, 'position' AS column_name, count(*) FILTER (WHERE NOT (position IS NULL OR trim(position) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(position), '[+-]?[0-9]+') THEN TRY_CAST(trim(position) AS INTEGER) END) IS NULL) AS failures FROM results
UNION ALL
SELECT 'results' AS table_name, 'positionOrder' AS column_name, count(*) FILTER (WHERE NOT (positionOrder IS NULL OR trim(positionOrder) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(positionOrder), '[+-]?[0-9]+') THEN TRY_CAST(trim(positionOrder) AS INTEGER) END) IS NULL) AS failures FROM results
UNION ALL
SELECT 'results' AS table_name, 'laps' AS column_name, count(*) FILTER (WHERE NOT (laps IS NULL OR trim(laps) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(laps), '[+-]?[0-9]+') THEN TRY_CAST(trim(laps) AS INTEGER) END) IS NULL) AS failures FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestLap' AS column_name, count(*) FILTER (WHERE NOT (fastestLap IS NULL OR trim(fastestLap) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(fastestLap), '[+-]?[0-9]+') THEN TRY_CAST(trim(fastestLap) AS INTEGER) END) IS NULL) AS failures FROM results
UNION ALL
SELECT 'results' AS table_name, 'milliseconds' AS column_name, count(*) FILTER (WHERE NOT (milliseconds IS NULL OR trim(milliseconds) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(milliseconds), '[+-]?[0-9]+') THEN TRY_CAST(trim(milliseconds) AS BIGINT) END) IS NULL) AS failures FROM results
UNION ALL
SELECT 'results' AS table_name, 'points' AS column_name, count(*) FILTER (WHERE NOT (points IS NULL OR trim(points) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(points), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(points) AS DOUBLE) END) IS NULL) AS failures FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestLapSpeed' AS column_name, count(*) FILTER (WHERE NOT (fastestLapSpeed IS NULL OR trim(fastestLapSpeed) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(fastestLapSpeed), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(fastestLapSpeed) AS DOUBLE) END) IS NULL) AS failures FROM results
UNION ALL
SELECT 'pit_stops' AS table_name, 'lap' AS column_name, count(*) FILTER (WHERE NOT (lap IS NULL OR trim(lap) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(lap), '[+-]?[0-9]+') THEN TRY_CAST(trim(lap) AS INTEGER) END) IS NULL) AS failures FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'milliseconds' AS column_name, count(*) FILTER (WHERE NOT (milliseconds IS NULL OR trim(milliseconds) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(milliseconds), '[+-]?[0-9]+') THEN TRY_CAST(trim(milliseconds) AS INTEGER) END) IS NULL) AS failures FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'duration' AS column_name, count(*) FILTER (WHERE NOT (duration IS NULL OR trim(duration) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(duration), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(duration) AS DOUBLE) END) IS NULL) AS failures FROM pit_stops
UNION ALL
SELECT 'lap_times' AS table_name, 'position' AS column_name, count(*) FILTER (WHERE NOT (position IS NULL OR trim(position) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(position), '[+-]?[0-9]+') THEN TRY_CAST(trim(position) AS INTEGER) END) IS NULL) AS failures FROM lap_times
UNION ALL
SELECT 'lap_times' AS table_name, 'milliseconds' AS column_name, count(*) FILTER (WHERE NOT (milliseconds IS NULL OR trim(milliseconds) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(milliseconds), '[+-]?[0-9]+') THEN TRY_CAST(trim(milliseconds) AS INTEGER) END) IS NULL) AS failures FROM lap_times
UNION ALL
SELECT 'qualifying' AS table_name, 'position' AS column_name, count(*) FILTER (WHERE NOT (position IS NULL OR trim(position) IN ('', '\N')) AND (CASE WHEN regexp_full_match(trim(position), '[+-]?[0-9]+') THEN TRY_CAST(trim(position) AS INTEGER) END) IS NULL) AS failures FROM qualifying
