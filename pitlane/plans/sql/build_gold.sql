SELECT 'gold_driver_season_stats' AS table_name, (SELECT count(*) FROM v_driver_season) AS row_count
UNION ALL SELECT 'gold_constructor_season_stats', (SELECT count(*) FROM v_constructor_season)
UNION ALL SELECT 'gold_driver_career_stats', (SELECT count(DISTINCT driver_id) FROM v_driver_season)
UNION ALL SELECT 'gold_circuit_race_stats', (SELECT count(*) FROM v_circuit)
UNION ALL SELECT 'gold_driver_standings_current', (SELECT count(*) FROM t_driver_standings s JOIN t_latest_race lr ON lr.race_id = s.race_id JOIN t_drivers d ON d.driver_id = s.driver_id)
UNION ALL SELECT 'gold_constructor_profile', (SELECT count(*) FROM v_constructor_profile)
UNION ALL SELECT 'gold_constructor_standings_current', (SELECT count(*) FROM t_constructor_standings s JOIN t_latest_race lr ON lr.race_id = s.race_id JOIN t_constructors c ON c.constructor_id = s.constructor_id)
UNION ALL SELECT 'gold_season_schedule', (SELECT count(*) FROM v_schedule)
UNION ALL SELECT 'gold_race_qualifying', (SELECT count(*) FROM v_qualifying)
UNION ALL SELECT 'gold_race_results_detail', (SELECT count(*) FROM v_detail)
UNION ALL SELECT 'gold_head_to_head_stats', (SELECT count(*) FROM v_head_to_head)
