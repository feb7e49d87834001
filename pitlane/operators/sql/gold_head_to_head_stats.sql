SELECT driver_a_id AS driverAId, driver_a_name AS driverAName, driver_b_id AS driverBId,
       driver_b_name AS driverBName, constructor_id AS constructorId, constructor_name AS constructorName,
       season, races_compared AS racesCompared, driver_a_finished_ahead_count AS driverAFinishedAheadCount,
       driver_b_finished_ahead_count AS driverBFinishedAheadCount, quali_races_compared AS qualiRacesCompared,
       driver_a_quali_ahead_count AS driverAQualiAheadCount, driver_b_quali_ahead_count AS driverBQualiAheadCount,
       driver_a_team_points AS driverATeamPoints, driver_b_team_points AS driverBTeamPoints
FROM v_head_to_head
