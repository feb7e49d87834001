SELECT race_id, season_year AS season, round_number AS round, race_name, race_url AS race_wiki_url,
       race_date, race_time, circuit_id, circuit_name, circuit_location, circuit_country, circuit_lat,
       circuit_lng, race_status, winner_name, winner_constructor, is_sprint_weekend
FROM v_schedule WHERE season_year = 2024
ORDER BY round, race_id
