SELECT qualify_id AS qualifyId, race_id AS raceId, season_year AS season, race_name AS raceName,
       race_date AS raceDate, qualifying_date AS qualifyingDate, qualify_position AS qualifyingPosition,
       driver_number AS driverNumber, driver_id AS driverId, driver_code AS driverCode, driver_name AS driverName,
       driver_nationality AS driverNationality, constructor_id AS constructorId, constructor_name AS constructorName,
       q1_time AS q1Time, q2_time AS q2Time, q3_time AS q3Time, best_qualifying_time AS bestQualifyingTime,
       best_session AS sessionReached, grid_position AS gridPosition
FROM v_qualifying
