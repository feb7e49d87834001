WITH laps AS (
    SELECT ra.circuit_id, l.lap_time_ms, l.race_id, l.driver_id, l.lap_number, ra.season_year
    FROM t_lap_times l JOIN t_races ra ON ra.race_id = l.race_id
    WHERE l.lap_time_ms IS NOT NULL
),
best AS (
    SELECT * FROM laps
    QUALIFY row_number() OVER (
        PARTITION BY circuit_id ORDER BY lap_time_ms, race_id, driver_id, lap_number) = 1
)
SELECT b.circuit_id, b.lap_time_ms AS record_lap_ms, b.driver_id, d.full_name AS driver_name,
       b.race_id, b.season_year AS season, b.lap_number
FROM best b LEFT JOIN t_drivers d ON d.driver_id = b.driver_id
