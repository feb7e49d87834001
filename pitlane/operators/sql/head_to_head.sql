SELECT * FROM v_head_to_head
WHERE season = 2024 AND races_compared > 0
ORDER BY races_compared DESC, driver_a_id, driver_b_id, constructor_id
LIMIT 200
