SELECT 'circuits' AS table_name, count(*) AS row_count FROM circuits
UNION ALL SELECT 'status_codes', count(*) FROM status_codes
UNION ALL SELECT 'drivers', count(*) FROM drivers
UNION ALL SELECT 'constructors', count(*) FROM constructors
UNION ALL SELECT 'races', count(*) FROM races
UNION ALL SELECT 'results', count(*) FROM results
UNION ALL SELECT 'qualifying', count(*) FROM qualifying
UNION ALL SELECT 'pit_stops', count(*) FROM pit_stops
UNION ALL SELECT 'lap_times', count(*) FROM lap_times
UNION ALL SELECT 'driver_standings', count(*) FROM driver_standings
UNION ALL SELECT 'constructor_standings', count(*) FROM constructor_standings
