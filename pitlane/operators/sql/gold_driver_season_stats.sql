SELECT driver_id, season_year, full_name, nationality, constructor_name, races_entered, wins, podiums,
       poles, dnfs, CAST(points_scored AS DECIMAL(10,2)) AS points_scored, avg_finish_position,
       avg_grid_position, fastest_laps, championship_position,
       CAST(championship_points AS DECIMAL(10,2)) AS championship_points
FROM v_driver_season
