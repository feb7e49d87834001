SELECT s.position AS standing_position, s.position_text, s.constructor_id, c.constructor_ref,
       c.constructor_name, c.nationality, s.points, s.wins
FROM t_constructor_standings s
JOIN t_latest_race lr ON lr.race_id = s.race_id
JOIN t_constructors c ON c.constructor_id = s.constructor_id
ORDER BY standing_position ASC NULLS LAST, s.constructor_id
