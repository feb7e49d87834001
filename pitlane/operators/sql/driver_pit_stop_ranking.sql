WITH per_driver AS (
    SELECT ra.season_year, p.driver_id, count(*) AS stops, avg(p.duration_ms) AS mean_duration_ms
    FROM t_pit_stops p JOIN t_races ra ON ra.race_id = p.race_id
    WHERE p.duration_ms IS NOT NULL
    GROUP BY ra.season_year, p.driver_id
    HAVING count(*) >= 1
)
SELECT season_year AS season,
       CAST(rank() OVER (PARTITION BY season_year ORDER BY mean_duration_ms) AS INTEGER) AS duration_rank,
       pd.driver_id, d.full_name AS driver_name, stops, mean_duration_ms
FROM per_driver pd LEFT JOIN t_drivers d ON d.driver_id = pd.driver_id
ORDER BY season DESC, duration_rank, pd.driver_id
