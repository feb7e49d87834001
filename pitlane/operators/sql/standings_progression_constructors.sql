WITH per_race AS (
    SELECT season_year, round_number, race_id, constructor_id, sum(coalesce(points, 0)) AS race_points
    FROM t_season_results GROUP BY season_year, round_number, race_id, constructor_id
),
cum AS (
    SELECT *, sum(race_points) OVER (
        PARTITION BY season_year, constructor_id ORDER BY round_number, race_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
    FROM per_race
)
SELECT season_year AS season, round_number AS round, race_id, constructor_id,
       CAST(race_points AS DOUBLE) AS race_points, CAST(cumulative_points AS DOUBLE) AS cumulative_points,
       CAST(rank() OVER (PARTITION BY race_id ORDER BY cumulative_points DESC) AS INTEGER) AS standing_rank
FROM cum
