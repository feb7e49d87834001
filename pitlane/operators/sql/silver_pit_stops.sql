SELECT * FROM t_pit_stops
