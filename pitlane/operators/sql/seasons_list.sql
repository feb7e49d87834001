SELECT DISTINCT season_year AS season FROM t_races ORDER BY season DESC
