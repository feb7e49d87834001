SELECT race_id, season_year AS season, round_number AS round, race_name, race_date FROM t_latest_race
