SELECT r.constructor_id, c.constructor_name,
       CAST(sum(coalesce(r.points, 0)) AS DOUBLE) AS points,
       count(*) FILTER (WHERE r.finish_position = 1) AS wins
FROM t_season_results r
JOIN t_constructors c ON c.constructor_id = r.constructor_id
WHERE r.season_year = 2024
GROUP BY r.constructor_id, c.constructor_name
ORDER BY points DESC, wins DESC, c.constructor_name ASC NULLS LAST, r.constructor_id
LIMIT 10
