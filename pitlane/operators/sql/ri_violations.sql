SELECT 'results' AS child_table, 'raceId' AS child_column, 'races' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.raceId) AS orphan_ids FROM results x WHERE x.raceId IS NOT NULL AND x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'results' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.driverId) AS orphan_ids FROM results x WHERE x.driverId IS NOT NULL AND x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'results' AS child_table, 'constructorId' AS child_column, 'constructors' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.constructorId) AS orphan_ids FROM results x WHERE x.constructorId IS NOT NULL AND x.constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
UNION ALL
SELECT 'results' AS child_table, 'statusId' AS child_column, 'status_codes' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.statusId) AS orphan_ids FROM results x WHERE x.statusId IS NOT NULL AND x.statusId NOT IN (SELECT statusId FROM status_codes WHERE statusId IS NOT NULL)
UNION ALL
SELECT 'races' AS child_table, 'circuitId' AS child_column, 'circuits' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.circuitId) AS orphan_ids FROM races x WHERE x.circuitId IS NOT NULL AND x.circuitId NOT IN (SELECT circuitId FROM circuits WHERE circuitId IS NOT NULL)
UNION ALL
SELECT 'qualifying' AS child_table, 'raceId' AS child_column, 'races' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.raceId) AS orphan_ids FROM qualifying x WHERE x.raceId IS NOT NULL AND x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'qualifying' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.driverId) AS orphan_ids FROM qualifying x WHERE x.driverId IS NOT NULL AND x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'qualifying' AS child_table, 'constructorId' AS child_column, 'constructors' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.constructorId) AS orphan_ids FROM qualifying x WHERE x.constructorId IS NOT NULL AND x.constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
UNION ALL
SELECT 'pit_stops' AS child_table, 'raceId' AS child_column, 'races' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.raceId) AS orphan_ids FROM pit_stops x WHERE x.raceId IS NOT NULL AND x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'pit_stops' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.driverId) AS orphan_ids FROM pit_stops x WHERE x.driverId IS NOT NULL AND x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'lap_times' AS child_table, 'raceId' AS child_column, 'races' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.raceId) AS orphan_ids FROM lap_times x WHERE x.raceId IS NOT NULL AND x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'lap_times' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.driverId) AS orphan_ids FROM lap_times x WHERE x.driverId IS NOT NULL AND x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'driver_standings' AS child_table, 'raceId' AS child_column, 'races' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.raceId) AS orphan_ids FROM driver_standings x WHERE x.raceId IS NOT NULL AND x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'driver_standings' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.driverId) AS orphan_ids FROM driver_standings x WHERE x.driverId IS NOT NULL AND x.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'constructor_standings' AS child_table, 'raceId' AS child_column, 'races' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.raceId) AS orphan_ids FROM constructor_standings x WHERE x.raceId IS NOT NULL AND x.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'constructor_standings' AS child_table, 'constructorId' AS child_column, 'constructors' AS parent_table, count(*) AS orphan_rows, count(DISTINCT x.constructorId) AS orphan_ids FROM constructor_standings x WHERE x.constructorId IS NOT NULL AND x.constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
