SELECT r.driver_id, d.full_name AS driver_name, c.constructor_name,
       CAST(sum(coalesce(r.points, 0)) AS DOUBLE) AS points,
       count(*) FILTER (WHERE r.finish_position = 1) AS wins
FROM t_season_results r
JOIN t_drivers d ON d.driver_id = r.driver_id
JOIN t_constructors c ON c.constructor_id = r.constructor_id
WHERE r.season_year = 2024
GROUP BY r.driver_id, d.full_name, c.constructor_name
ORDER BY points DESC, wins DESC, driver_name ASC NULLS LAST, r.driver_id, c.constructor_name ASC NULLS LAST
LIMIT 20
