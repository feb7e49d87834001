SELECT 'silver_drivers' AS table_name, (SELECT count(*) FROM t_drivers) AS row_count
UNION ALL SELECT 'silver_circuits', (SELECT count(*) FROM t_circuits)
UNION ALL SELECT 'silver_races', (SELECT count(*) FROM t_races)
UNION ALL SELECT 'silver_constructors', (SELECT count(*) FROM t_constructors)
UNION ALL SELECT 'silver_race_results', (SELECT count(*) FROM t_results)
UNION ALL SELECT 'silver_pit_stops', (SELECT count(*) FROM t_pit_stops)
UNION ALL SELECT 'silver_lap_times', (SELECT count(*) FROM t_lap_times)
UNION ALL SELECT 'silver_qualifying', (SELECT count(*) FROM t_qualifying)
