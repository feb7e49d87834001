WITH totals AS (
    SELECT driver_id, min(season_year) AS career_start_year, max(season_year) AS career_end_year,
           count(DISTINCT season_year) AS seasons_active, count(*) AS total_races,
           count(*) FILTER (WHERE finish_position = 1) AS total_wins,
           count(*) FILTER (WHERE finish_position <= 3) AS total_podiums,
           count(*) FILTER (WHERE grid_position = 1) AS total_poles,
           count(*) FILTER (WHERE is_dnf) AS total_dnfs,
           sum(coalesce(points, 0)) AS total_points,
           sum(finish_position) AS fs, count(finish_position) AS fn
    FROM t_season_results GROUP BY driver_id
),
titles AS (
    SELECT driver_id, count(*) AS n FROM t_driver_final WHERE championship_position = 1 GROUP BY driver_id
)
SELECT t.driver_id, d.full_name, d.nationality, t.career_start_year, t.career_end_year, t.seasons_active,
       t.total_races, t.total_wins, t.total_podiums, t.total_poles, t.total_dnfs,
       CAST(t.total_points AS DOUBLE) AS total_points,
       ((20000 * t.total_wins + t.total_races) // (2 * t.total_races)) / 100.0 AS win_rate_pct,
       ((20000 * t.total_podiums + t.total_races) // (2 * t.total_races)) / 100.0 AS podium_rate_pct,
       CASE WHEN t.fn > 0 THEN ((200 * t.fs + t.fn) // (2 * t.fn)) / 100.0 END AS avg_finish_position,
       coalesce(ti.n, 0) AS championships
FROM totals t
LEFT JOIN t_drivers d ON d.driver_id = t.driver_id
LEFT JOIN titles ti ON ti.driver_id = t.driver_id
ORDER BY total_points DESC, t.driver_id
