SELECT * FROM v_constructor_season WHERE season_year = 2024
ORDER BY points_scored DESC NULLS LAST, wins DESC, constructor_id
