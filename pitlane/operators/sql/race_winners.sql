SELECT r.race_id, r.round_number AS round, ra.race_name, r.driver_id AS winner_driver_id,
       d.full_name AS winner_name, r.constructor_id AS winner_constructor_id, c.constructor_name
FROM t_season_results r
JOIN t_races ra ON ra.race_id = r.race_id
JOIN t_drivers d ON d.driver_id = r.driver_id
JOIN t_constructors c ON c.constructor_id = r.constructor_id
WHERE r.season_year = 2024 AND r.finish_position = 1
ORDER BY round, r.race_id, winner_driver_id
