SELECT 'bronze' AS layer, 'circuits' AS table_name, (SELECT count(*) FROM circuits) AS row_count
UNION ALL SELECT 'bronze', 'status_codes', (SELECT count(*) FROM status_codes)
UNION ALL SELECT 'bronze', 'drivers', (SELECT count(*) FROM drivers)
UNION ALL SELECT 'bronze', 'constructors', (SELECT count(*) FROM constructors)
UNION ALL SELECT 'bronze', 'races', (SELECT count(*) FROM races)
UNION ALL SELECT 'bronze', 'results', (SELECT count(*) FROM results)
UNION ALL SELECT 'bronze', 'qualifying', (SELECT count(*) FROM qualifying)
UNION ALL SELECT 'bronze', 'pit_stops', (SELECT count(*) FROM pit_stops)
UNION ALL SELECT 'bronze', 'lap_times', (SELECT count(*) FROM lap_times)
UNION ALL SELECT 'bronze', 'driver_standings', (SELECT count(*) FROM driver_standings)
UNION ALL SELECT 'bronze', 'constructor_standings', (SELECT count(*) FROM constructor_standings)
UNION ALL SELECT 'silver', 'silver_drivers', (SELECT count(*) FROM t_drivers)
UNION ALL SELECT 'silver', 'silver_circuits', (SELECT count(*) FROM t_circuits)
UNION ALL SELECT 'silver', 'silver_races', (SELECT count(*) FROM t_races)
UNION ALL SELECT 'silver', 'silver_constructors', (SELECT count(*) FROM t_constructors)
UNION ALL SELECT 'silver', 'silver_race_results', (SELECT count(*) FROM t_results)
UNION ALL SELECT 'silver', 'silver_pit_stops', (SELECT count(*) FROM t_pit_stops)
UNION ALL SELECT 'silver', 'silver_lap_times', (SELECT count(*) FROM t_lap_times)
UNION ALL SELECT 'silver', 'silver_qualifying', (SELECT count(*) FROM t_qualifying)
UNION ALL SELECT 'gold', 'gold_driver_season_stats', (SELECT count(*) FROM v_driver_season)
UNION ALL SELECT 'gold', 'gold_constructor_season_stats', (SELECT count(*) FROM v_constructor_season)
UNION ALL SELECT 'gold', 'gold_driver_career_stats', (SELECT count(DISTINCT driver_id) FROM v_driver_season)
UNION ALL SELECT 'gold', 'gold_circuit_race_stats', (SELECT count(*) FROM v_circuit)
UNION ALL SELECT 'gold', 'gold_driver_standings_current', (SELECT count(*) FROM t_driver_standings s JOIN t_latest_race lr ON lr.race_id = s.race_id JOIN t_drivers d ON d.driver_id = s.driver_id)
UNION ALL SELECT 'gold', 'gold_constructor_profile', (SELECT count(*) FROM v_constructor_profile)
UNION ALL SELECT 'gold', 'gold_constructor_standings_current', (SELECT count(*) FROM t_constructor_standings s JOIN t_latest_race lr ON lr.race_id = s.race_id JOIN t_constructors c ON c.constructor_id = s.constructor_id)
UNION ALL SELECT 'gold', 'gold_season_schedule', (SELECT count(*) FROM v_schedule)
UNION ALL SELECT 'gold', 'gold_race_qualifying', (SELECT count(*) FROM v_qualifying)
UNION ALL SELECT 'gold', 'gold_race_results_detail', (SELECT count(*) FROM v_detail)
UNION ALL SELECT 'gold', 'gold_head_to_head_stats', (SELECT count(*) FROM v_head_to_head)
