SELECT * FROM t_lap_times
