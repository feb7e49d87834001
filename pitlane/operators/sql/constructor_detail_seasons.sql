SELECT * FROM v_constructor_season WHERE constructor_id = 1 ORDER BY season_year DESC
