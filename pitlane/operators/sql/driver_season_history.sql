SELECT * FROM v_driver_season WHERE driver_id = 1 ORDER BY season_year DESC
