SELECT r.season_year AS season, r.round_number AS round, l.race_id, l.lap_number, l.driver_id,
       d.full_name AS driver_name, l.track_position
FROM t_lap_times l
LEFT JOIN t_races r ON r.race_id = l.race_id
LEFT JOIN t_drivers d ON d.driver_id = l.driver_id
