WITH team AS (
    SELECT r.driver_id, r.constructor_id, c.constructor_name
    FROM t_results r
    JOIN t_latest_race lr ON lr.race_id = r.race_id
    JOIN t_constructors c ON c.constructor_id = r.constructor_id
    QUALIFY row_number() OVER (PARTITION BY r.driver_id ORDER BY r.result_id DESC) = 1
)
SELECT s.position, s.position_text, s.driver_id, d.code, d.full_name, d.nationality,
       t.constructor_id, t.constructor_name, s.points, s.wins
FROM t_driver_standings s
JOIN t_latest_race lr ON lr.race_id = s.race_id
JOIN t_drivers d ON d.driver_id = s.driver_id
JOIN team t ON t.driver_id = s.driver_id
ORDER BY s.position ASC NULLS LAST, s.driver_id
