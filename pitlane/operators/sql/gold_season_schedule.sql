SELECT race_id AS raceId, season_year AS season, round_number AS round, race_name AS raceName,
       race_url AS raceWikiUrl, race_date AS raceDate, race_time AS raceTime, fp1_date, fp1_time, fp2_date,
       fp2_time, fp3_date, fp3_time, quali_date, quali_time, sprint_date, sprint_time,
       is_sprint_weekend AS isSprintWeekend, circuit_id AS circuitId, circuit_ref AS circuitRef,
       circuit_name AS circuitName, circuit_location AS circuitLocation, circuit_country AS circuitCountry,
       circuit_lat AS circuitLat, circuit_lng AS circuitLng, circuit_url AS circuitWikiUrl,
       race_status AS raceStatus, winner_name AS winnerName, winner_constructor AS winnerConstructor
FROM v_schedule
