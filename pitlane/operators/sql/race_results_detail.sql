WITH target AS (SELECT min(race_id) AS race_id FROM t_season_results WHERE season_year = 2024)
SELECT v.* FROM v_detail v JOIN target ON target.race_id = v.race_id
WHERE v.season = 2024
ORDER BY position_order ASC NULLS LAST, result_id
