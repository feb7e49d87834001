SELECT race_id, driver_id, count(DISTINCT stop_number) AS stops,
       coalesce(list(lap ORDER BY stop_number) FILTER (WHERE lap IS NOT NULL), []) AS laps_pitted,
       CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms, min(duration_ms) AS min_duration_ms,
       avg(duration_ms) AS mean_duration_ms
FROM t_pit_stops GROUP BY race_id, driver_id
