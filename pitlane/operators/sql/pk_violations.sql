SELECT 'circuits' AS table_name, coalesce(CAST(circuitId AS VARCHAR), 'null') AS key_value, count(*) AS row_count FROM circuits GROUP BY circuitId HAVING count(*) > 1 OR circuitId IS NULL
UNION ALL
SELECT 'status_codes' AS table_name, coalesce(CAST(statusId AS VARCHAR), 'null') AS key_value, count(*) AS row_count FROM status_codes GROUP BY statusId HAVING count(*) > 1 OR statusId IS NULL
UNION ALL
SELECT 'drivers' AS table_name, coalesce(CAST(driverId AS VARCHAR), 'null') AS key_value, count(*) AS row_count FROM drivers GROUP BY driverId HAVING count(*) > 1 OR driverId IS NULL
UNION ALL
SELECT 'constructors' AS table_name, coalesce(CAST(constructorId AS VARCHAR), 'null') AS key_value, count(*) AS row_count FROM constructors GROUP BY constructorId HAVING count(*) > 1 OR constructorId IS NULL
UNION ALL
SELECT 'races' AS table_name, coalesce(CAST(raceId AS VARCHAR), 'null') AS key_value, count(*) AS row_count FROM races GROUP BY raceId HAVING count(*) > 1 OR raceId IS NULL
UNION ALL
SELECT 'results' AS table_name, coalesce(CAST(resultId AS VARCHAR), 'null') AS key_value, count(*) AS row_count FROM results GROUP BY resultId HAVING count(*) > 1 OR resultId IS NULL
UNION ALL
SELECT 'qualifying' AS table_name, coalesce(CAST(qualifyId AS VARCHAR), 'null') AS key_value, count(*) AS row_count FROM qualifying GROUP BY qualifyId HAVING count(*) > 1 OR qualifyId IS NULL
UNION ALL
SELECT 'pit_stops' AS table_name, coalesce(CAST(raceId AS VARCHAR), 'null') || '|' || coalesce(CAST(driverId AS VARCHAR), 'null') || '|' || coalesce(stop, 'null') AS key_value, count(*) AS row_count FROM pit_stops GROUP BY raceId, driverId, stop HAVING count(*) > 1 OR raceId IS NULL OR driverId IS NULL OR stop IS NULL
UNION ALL
SELECT 'lap_times' AS table_name, coalesce(CAST(raceId AS VARCHAR), 'null') || '|' || coalesce(CAST(driverId AS VARCHAR), 'null') || '|' || coalesce(lap, 'null') AS key_value, count(*) AS row_count FROM lap_times GROUP BY raceId, driverId, lap HAVING count(*) > 1 OR raceId IS NULL OR driverId IS NULL OR lap IS NULL
UNION ALL
SELECT 'driver_standings' AS table_name, coalesce(CAST(driverStandingsId AS VARCHAR), 'null') AS key_value, count(*) AS row_count FROM driver_standings GROUP BY driverStandingsId HAVING count(*) > 1 OR driverStandingsId IS NULL
UNION ALL
SELECT 'constructor_standings' AS table_name, coalesce(CAST(constructorStandingsId AS VARCHAR), 'null') AS key_value, count(*) AS row_count FROM constructor_standings GROUP BY constructorStandingsId HAVING count(*) > 1 OR constructorStandingsId IS NULL
