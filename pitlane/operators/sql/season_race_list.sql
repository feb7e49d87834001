WITH winner AS (
    SELECT race_id, driver_id FROM t_results WHERE finish_position = 1
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY result_id) = 1
)
SELECT r.race_id, r.round_number AS round, r.race_name, r.race_date, c.circuit_name, d.full_name AS winner_name
FROM t_races r
JOIN t_circuits c ON c.circuit_id = r.circuit_id
LEFT JOIN winner w ON w.race_id = r.race_id
LEFT JOIN t_drivers d ON d.driver_id = w.driver_id
WHERE r.season_year = 2024
ORDER BY round, r.race_id
