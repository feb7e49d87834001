WITH season AS (
    SELECT driver_id, season_year, races_entered, wins, podiums, poles, dnfs,
           CAST(points_scored AS DECIMAL(10,2)) AS points_scored, championship_position
    FROM v_driver_season
),
totals AS (
    SELECT driver_id, min(season_year) AS career_start_year, max(season_year) AS career_end_year,
           count(DISTINCT season_year) AS seasons_active, sum(races_entered) AS total_races,
           sum(wins) AS total_wins, sum(podiums) AS total_podiums, sum(poles) AS total_poles,
           sum(dnfs) AS total_dnfs, sum(points_scored) AS total_points,
           count(*) FILTER (WHERE championship_position = 1) AS championships
    FROM season GROUP BY driver_id
),
fin AS (SELECT driver_id, avg(finish_position) AS avg_finish_position FROM t_season_results GROUP BY driver_id)
SELECT t.driver_id, d.full_name, d.nationality, t.career_start_year, t.career_end_year, t.seasons_active,
       t.total_races, t.total_wins, t.total_podiums, t.total_poles, t.total_dnfs,
       CAST(t.total_points AS DECIMAL(20,2)) AS total_points,
       CASE WHEN t.total_races > 0 THEN ((20000 * t.total_wins + t.total_races) // (2 * t.total_races)) / 100.0 END AS win_rate_pct,
       CASE WHEN t.total_races > 0 THEN ((20000 * t.total_podiums + t.total_races) // (2 * t.total_races)) / 100.0 END AS podium_rate_pct,
       fin.avg_finish_position, t.championships
FROM totals t
LEFT JOIN t_drivers d ON d.driver_id = t.driver_id
LEFT JOIN fin ON fin.driver_id = t.driver_id
