SELECT result_id AS resultId, race_id AS raceId, season, round, race_name AS raceName, race_date AS raceDate,
       circuit_name AS circuitName, circuit_country AS circuitCountry, driver_id AS driverId,
       driver_code AS driverCode, driver_name AS driverName, driver_nationality AS driverNationality,
       permanent_number AS permanentNumber, constructor_id AS constructorId, constructor_name AS constructorName,
       grid_position AS gridPosition, finish_position AS finishPosition, position_text AS positionText,
       position_order AS positionOrder, points, laps_completed AS lapsCompleted, race_time_ms AS raceTimeMs,
       race_time_formatted AS raceTimeFormatted, gap_to_leader_ms AS gapToLeaderMs,
       fastest_lap_number AS fastestLapNumber, fastest_lap_time AS fastestLapTime,
       fastest_lap_speed AS fastestLapSpeed, is_fastest_lap AS isFastestLap, is_dnf AS isDNF,
       status_id AS statusId, status_description AS statusDescription
FROM v_detail
