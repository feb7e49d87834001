WITH timed AS (
    SELECT q.qualify_id, q.race_id, q.driver_id,
           CASE WHEN regexp_full_match(trim(coalesce(q.q3_time, q.q2_time, q.q1_time)), '[0-9]+:[0-9]{2}\.[0-9]{3}')
                THEN CAST(split_part(trim(coalesce(q.q3_time, q.q2_time, q.q1_time)), ':', 1) AS BIGINT) * 60000
                     + CAST(substr(split_part(trim(coalesce(q.q3_time, q.q2_time, q.q1_time)), ':', 2), 1, 2) AS BIGINT) * 1000
                     + CAST(substr(split_part(trim(coalesce(q.q3_time, q.q2_time, q.q1_time)), ':', 2), 4, 3) AS BIGINT)
           END AS best_time_ms
    FROM t_qualifying q WHERE q.race_id IN (SELECT race_id FROM t_races)
),
pole AS (SELECT race_id, min(best_time_ms) AS pole FROM timed GROUP BY race_id)
SELECT t.qualify_id, t.race_id, t.driver_id, t.best_time_ms,
       CASE WHEN t.best_time_ms IS NOT NULL THEN p.pole END AS pole_time_ms,
       t.best_time_ms - p.pole AS gap_to_pole_ms,
       (t.best_time_ms - p.pole) * 100.0 / p.pole AS gap_to_pole_pct
FROM timed t LEFT JOIN pole p ON p.race_id = t.race_id
