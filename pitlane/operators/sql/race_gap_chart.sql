WITH timed AS (
    SELECT cur.race_id, cur.lap_number, cur.driver_id,
           CASE WHEN cur.lap_number >= 1 AND count(past.lap_time_ms) = cur.lap_number THEN CAST(sum(past.lap_time_ms) AS BIGINT) END AS race_time_ms
    FROM t_lap_times cur
    LEFT JOIN t_lap_times past ON past.race_id = cur.race_id AND past.driver_id = cur.driver_id
         AND past.lap_number BETWEEN 1 AND cur.lap_number
    GROUP BY cur.race_id, cur.lap_number, cur.driver_id
),
ordered AS (
    SELECT race_id, lap_number, driver_id,
           race_time_ms - min(race_time_ms) OVER (PARTITION BY race_id, lap_number) AS gap_to_leader_ms,
           race_time_ms - lag(race_time_ms) OVER (PARTITION BY race_id, lap_number ORDER BY race_time_ms, driver_id) AS gap_to_car_ahead_ms
    FROM timed WHERE race_time_ms IS NOT NULL
)
SELECT t.race_id, t.lap_number, t.driver_id, t.race_time_ms, o.gap_to_leader_ms, o.gap_to_car_ahead_ms
FROM timed t LEFT JOIN ordered o ON o.race_id = t.race_id AND o.lap_number = t.lap_number AND o.driver_id = t.driver_id
