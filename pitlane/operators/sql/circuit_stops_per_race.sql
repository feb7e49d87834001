WITH per_car AS (
    SELECT p.race_id, p.driver_id, count(*) AS stops FROM t_pit_stops p GROUP BY p.race_id, p.driver_id
)
SELECT ra.circuit_id, count(DISTINCT pc.race_id) AS races_with_stops, sum(pc.stops) AS total_stops,
       sum(pc.stops) / count(DISTINCT pc.race_id) AS avg_stops_per_race,
       avg(pc.stops) AS avg_stops_per_car
FROM per_car pc JOIN t_races ra ON ra.race_id = pc.race_id
GROUP BY ra.circuit_id
