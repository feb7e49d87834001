SELECT race_id, season_year, round_number, circuit_id, race_name, race_date FROM t_races
