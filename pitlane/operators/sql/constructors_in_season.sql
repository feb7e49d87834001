SELECT c.constructor_id, c.constructor_name FROM t_constructors c
WHERE c.constructor_id IN (SELECT constructor_id FROM t_season_results WHERE season_year = 2024)
ORDER BY c.constructor_name ASC NULLS LAST, c.constructor_id
