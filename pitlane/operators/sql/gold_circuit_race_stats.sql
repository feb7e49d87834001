SELECT circuit_id, circuit_name, city, country, altitude, total_races_held, first_race_year, last_race_year,
       most_wins_driver, most_wins_count, avg_pit_stops_per_race, CAST(trunc(avg_lap_time_ms) AS BIGINT) AS avg_lap_time_ms
FROM v_circuit
