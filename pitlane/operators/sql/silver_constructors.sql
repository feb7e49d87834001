SELECT constructor_id, constructor_ref, constructor_name, nationality FROM t_constructors
