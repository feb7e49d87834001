SELECT circuit_id, circuit_ref, circuit_name, city, country, latitude, longitude, altitude FROM t_circuits
