WITH team AS (
    SELECT r.driver_id, r.constructor_id FROM t_results r JOIN t_latest_race lr ON lr.race_id = r.race_id
    QUALIFY row_number() OVER (PARTITION BY r.driver_id ORDER BY r.result_id DESC) = 1
)
SELECT s.position AS position, s.position_text AS positionText, s.driver_id AS driverId,
       d.driver_ref AS driverRef, d.code AS code, d.number AS permanentNumber, d.full_name AS fullName,
       d.nationality AS nationality, c.constructor_name AS constructorName, c.constructor_ref AS constructorRef,
       s.points AS points, s.wins AS wins, lr.season_year AS season, lr.race_name AS lastRaceName,
       lr.race_date AS lastRaceDate, lr.round_number AS roundsCompleted
FROM t_driver_standings s
JOIN t_latest_race lr ON lr.race_id = s.race_id
JOIN t_drivers d ON d.driver_id = s.driver_id
LEFT JOIN team t ON t.driver_id = s.driver_id
LEFT JOIN t_constructors c ON c.constructor_id = t.constructor_id
