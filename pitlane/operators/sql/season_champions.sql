WITH d_at AS (SELECT s.*, f.season_year FROM t_driver_standings s JOIN t_final_race f ON f.race_id = s.race_id),
c_at AS (SELECT s.*, f.season_year FROM t_constructor_standings s JOIN t_final_race f ON f.race_id = s.race_id),
seasons AS (SELECT season_year FROM d_at UNION SELECT season_year FROM c_at),
dchamp AS (
    SELECT season_year, driver_id, points FROM d_at WHERE position = 1
    QUALIFY row_number() OVER (PARTITION BY season_year ORDER BY driver_id) = 1
),
cchamp AS (
    SELECT season_year, constructor_id, points FROM c_at WHERE position = 1
    QUALIFY row_number() OVER (PARTITION BY season_year ORDER BY constructor_id) = 1
)
SELECT s.season_year AS season, dc.driver_id AS champion_driver_id, d.full_name AS champion_driver_name,
       dc.points AS champion_driver_points, cc.constructor_id AS champion_constructor_id,
       c.constructor_name AS champion_constructor_name, cc.points AS champion_constructor_points
FROM seasons s
LEFT JOIN dchamp dc ON dc.season_year = s.season_year
LEFT JOIN t_drivers d ON d.driver_id = dc.driver_id
LEFT JOIN cchamp cc ON cc.season_year = s.season_year
LEFT JOIN t_constructors c ON c.constructor_id = cc.constructor_id
