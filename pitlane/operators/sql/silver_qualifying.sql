SELECT qualify_id, race_id, driver_id, constructor_id, qualify_position, q1_time, q2_time, q3_time, best_session FROM t_qualifying
