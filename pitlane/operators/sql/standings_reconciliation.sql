WITH supplied AS (
    SELECT race_id, driver_id, points FROM t_driver_standings
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY standings_id) = 1
)
SELECT p.race_id, p.driver_id, s.points AS supplied_points, p.cumulative_points AS computed_points
FROM v_progression_drivers p
LEFT JOIN supplied s ON s.race_id = p.race_id AND s.driver_id = p.driver_id
WHERE s.points IS NULL OR abs(s.points - p.cumulative_points) > 0.001
