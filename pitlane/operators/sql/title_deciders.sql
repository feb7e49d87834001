WITH pts AS (
    SELECT r.season_year AS season, r.race_id, r.round_number, s.driver_id, coalesce(sum(s.points), 0) AS points
    FROM t_results s JOIN t_races r ON r.race_id = s.race_id GROUP BY ALL
),
raced AS (
    SELECT season, race_id, round_number,
           row_number() OVER (PARTITION BY season ORDER BY round_number, race_id) AS place,
           count(*) OVER (PARTITION BY season) AS rounds
    FROM (SELECT DISTINCT season, race_id, round_number FROM pts)
),
placed AS (SELECT p.season, p.driver_id, p.points, r.place FROM pts p JOIN raced r USING (season, race_id)),
haul AS (SELECT season, max(points) AS best FROM pts GROUP BY season),
totals AS (
    SELECT r.season, r.place, d.driver_id, coalesce(sum(p.points) FILTER (WHERE p.place <= r.place), 0) AS total
    FROM raced r JOIN (SELECT DISTINCT season, driver_id FROM pts) d ON d.season = r.season
    JOIN placed p ON p.season = d.season AND p.driver_id = d.driver_id
    GROUP BY r.season, r.place, d.driver_id
),
tops AS (
    SELECT season, place, max(total, 2) AS top, arg_max(driver_id, total) AS driver_id FROM totals GROUP BY season, place
),
decided AS (
    SELECT t.season, r.race_id, r.round_number, r.rounds - r.place AS races_left, t.driver_id, t.top[1] - t.top[2] AS points_lead
    FROM tops t JOIN raced r ON r.season = t.season AND r.place = t.place JOIN haul h ON h.season = t.season
    WHERE t.top[2] IS NULL OR t.top[1] > t.top[2] + h.best * (r.rounds - r.place)
    QUALIFY row_number() OVER (PARTITION BY t.season ORDER BY t.place) = 1
)
SELECT s.season, d.race_id, d.round_number AS round, CAST(d.races_left AS INTEGER) AS races_left, d.driver_id, n.full_name AS driver_name, d.points_lead
FROM haul s LEFT JOIN decided d ON d.season = s.season LEFT JOIN t_drivers n ON n.driver_id = d.driver_id
