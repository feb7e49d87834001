WITH target AS (SELECT min(race_id) AS race_id FROM t_season_results WHERE season_year = 2024)
SELECT qualify_id, v.race_id, season_year AS season, race_name, qualify_position AS qualifying_position,
       driver_number, driver_id, driver_code, driver_name, driver_nationality, constructor_id,
       constructor_name, q1_time, q2_time, q3_time, best_qualifying_time, best_session AS session_reached,
       grid_position
FROM v_qualifying v JOIN target ON target.race_id = v.race_id
ORDER BY qualifying_position ASC NULLS LAST, qualify_id
