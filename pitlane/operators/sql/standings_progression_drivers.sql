SELECT * FROM v_progression_drivers
