SELECT * FROM v_driver_season WHERE season_year = 2024
ORDER BY points_scored DESC NULLS LAST, wins DESC, driver_id
