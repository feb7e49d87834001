SELECT driver_id, driver_ref, full_name, forename, surname, nationality, dob, code, number FROM t_drivers
