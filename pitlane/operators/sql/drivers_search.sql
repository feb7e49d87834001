SELECT driver_id, full_name, nationality, code FROM t_drivers
WHERE lower(full_name) LIKE '%ka%'
ORDER BY full_name ASC NULLS LAST, driver_id
LIMIT 100
