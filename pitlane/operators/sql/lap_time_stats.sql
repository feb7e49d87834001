WITH per_car AS (
    SELECT race_id, driver_id, count(DISTINCT lap_number) AS laps, min(lap_time_ms) AS best_lap_ms,
           avg(lap_time_ms) AS mean_lap_ms, stddev_samp(lap_time_ms) AS stddev_lap_ms
    FROM t_lap_times GROUP BY race_id, driver_id
),
race_best AS (SELECT race_id, min(lap_time_ms) AS race_best_lap_ms FROM t_lap_times GROUP BY race_id)
SELECT p.race_id, p.driver_id, p.laps, p.best_lap_ms, p.mean_lap_ms, p.stddev_lap_ms, rb.race_best_lap_ms,
       p.best_lap_ms - rb.race_best_lap_ms AS gap_to_race_best_ms
FROM per_car p JOIN race_best rb ON rb.race_id = p.race_id
