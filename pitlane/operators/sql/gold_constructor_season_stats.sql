SELECT * FROM v_constructor_season
