WITH per_race AS (
    SELECT season_year, round_number, race_id, driver_id, sum(coalesce(points, 0)) AS race_points
    FROM t_season_results GROUP BY season_year, round_number, race_id, driver_id
)
SELECT season_year AS season, round_number AS round, race_id, driver_id,
       CAST(race_points AS DOUBLE) AS race_points,
       CAST(sum(race_points) OVER w AS DOUBLE) AS form_points,
       count(*) OVER w AS races_in_form
FROM per_race
WINDOW w AS (PARTITION BY season_year, driver_id ORDER BY round_number, race_id
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
