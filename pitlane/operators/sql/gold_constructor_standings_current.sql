SELECT s.position AS standingPosition, s.position_text AS positionText, s.constructor_id AS constructorId,
       c.constructor_ref AS constructorRef, c.constructor_name AS constructorName, c.nationality AS nationality,
       s.points AS points, s.wins AS wins, lr.season_year AS season, lr.race_name AS lastRaceName,
       lr.race_date AS lastRaceDate, lr.round_number AS roundsCompleted
FROM t_constructor_standings s
JOIN t_latest_race lr ON lr.race_id = s.race_id
JOIN t_constructors c ON c.constructor_id = s.constructor_id
