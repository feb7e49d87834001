WITH pit_laps AS (SELECT DISTINCT race_id, driver_id, lap FROM t_pit_stops WHERE lap IS NOT NULL),
numbered AS (
    SELECT l.race_id, l.driver_id, l.lap_number, any_value(l.lap_time_ms) AS lap_time_ms,
           1 + count(p.lap) FILTER (p.lap < l.lap_number) AS stint,
           count(p.lap) FILTER (p.lap = l.lap_number) > 0 AS pits
    FROM t_lap_times l LEFT JOIN pit_laps p ON p.race_id = l.race_id AND p.driver_id = l.driver_id
    GROUP BY l.race_id, l.driver_id, l.lap_number
),
marked AS (
    SELECT *, lap_time_ms IS NOT NULL AND NOT pits
              AND lap_number > min(lap_number) OVER (PARTITION BY race_id, driver_id, stint) AS clean
    FROM numbered
)
SELECT race_id, driver_id, stint::INT AS stint, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
       count(*) AS laps, count(*) FILTER (clean) AS clean_laps, avg(lap_time_ms) FILTER (clean) AS mean_clean_lap_ms,
       CASE WHEN count(*) FILTER (clean) > 1
            THEN round(regr_slope(lap_time_ms, lap_number) FILTER (clean), 6) END AS pace_loss_ms_per_lap
FROM marked GROUP BY race_id, driver_id, stint
