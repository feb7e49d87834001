SELECT * FROM v_circuit ORDER BY total_races_held DESC, circuit_id
