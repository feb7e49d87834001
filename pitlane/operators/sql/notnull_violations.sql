SELECT 'silver_drivers' AS table_name, 'full_name' AS column_name, count(*) FILTER (WHERE full_name IS NULL) AS null_count FROM t_drivers
UNION ALL
SELECT 'silver_races' AS table_name, 'season_year' AS column_name, count(*) FILTER (WHERE season_year IS NULL) AS null_count FROM t_races
UNION ALL
SELECT 'silver_races' AS table_name, 'round_number' AS column_name, count(*) FILTER (WHERE round_number IS NULL) AS null_count FROM t_races
UNION ALL
SELECT 'silver_races' AS table_name, 'circuit_id' AS column_name, count(*) FILTER (WHERE circuit_id IS NULL) AS null_count FROM t_races
UNION ALL
SELECT 'silver_race_results' AS table_name, 'race_id' AS column_name, count(*) FILTER (WHERE race_id IS NULL) AS null_count FROM t_results
UNION ALL
SELECT 'silver_race_results' AS table_name, 'driver_id' AS column_name, count(*) FILTER (WHERE driver_id IS NULL) AS null_count FROM t_results
UNION ALL
SELECT 'silver_race_results' AS table_name, 'constructor_id' AS column_name, count(*) FILTER (WHERE constructor_id IS NULL) AS null_count FROM t_results
UNION ALL
SELECT 'silver_race_results' AS table_name, 'is_dnf' AS column_name, count(*) FILTER (WHERE is_dnf IS NULL) AS null_count FROM t_results
UNION ALL
SELECT 'silver_qualifying' AS table_name, 'race_id' AS column_name, count(*) FILTER (WHERE race_id IS NULL) AS null_count FROM t_qualifying
UNION ALL
SELECT 'silver_qualifying' AS table_name, 'driver_id' AS column_name, count(*) FILTER (WHERE driver_id IS NULL) AS null_count FROM t_qualifying
UNION ALL
SELECT 'silver_qualifying' AS table_name, 'constructor_id' AS column_name, count(*) FILTER (WHERE constructor_id IS NULL) AS null_count FROM t_qualifying
UNION ALL
SELECT 'silver_qualifying' AS table_name, 'best_session' AS column_name, count(*) FILTER (WHERE best_session IS NULL) AS null_count FROM t_qualifying
