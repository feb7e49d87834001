WITH best AS (
    SELECT race_id, lap_time_ms, driver_id, lap_number FROM t_lap_times WHERE lap_time_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY lap_time_ms, driver_id, lap_number) = 1
),
ranked AS (
    SELECT race_id, driver_id FROM t_results WHERE fastest_lap_rank = '1'
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY result_id) = 1
)
SELECT b.race_id, b.lap_time_ms AS fastest_lap_ms, b.driver_id, b.lap_number,
       r.driver_id AS results_fastest_driver_id,
       CASE WHEN r.driver_id IS NOT NULL THEN b.driver_id = r.driver_id END AS agrees
FROM best b LEFT JOIN ranked r ON r.race_id = b.race_id
