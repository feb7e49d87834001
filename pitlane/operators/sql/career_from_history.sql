WITH s AS (SELECT * FROM v_driver_season),
agg AS (
    SELECT driver_id, any_value(full_name) AS full_name, any_value(nationality) AS nationality,
           min(season_year) AS career_start_year, max(season_year) AS career_end_year,
           count(*) AS seasons_active, sum(races_entered) AS total_races, sum(wins) AS total_wins,
           sum(podiums) AS total_podiums, sum(poles) AS total_poles, sum(dnfs) AS total_dnfs,
           sum(points_scored) AS total_points,
           sum(CAST(round(avg_finish_position * 10) AS BIGINT) * races_entered) FILTER (WHERE avg_finish_position IS NOT NULL) AS ws,
           sum(races_entered) FILTER (WHERE avg_finish_position IS NOT NULL) AS wn,
           count(*) FILTER (WHERE championship_position = 1) AS championships
    FROM s GROUP BY driver_id
)
SELECT driver_id, full_name, nationality, career_start_year, career_end_year, seasons_active, total_races,
       total_wins, total_podiums, total_poles, total_dnfs, CAST(total_points AS DOUBLE) AS total_points,
       CASE WHEN total_races > 0 THEN ((20000 * total_wins + total_races) // (2 * total_races)) / 100.0 END AS win_rate_pct,
       CASE WHEN total_races > 0 THEN ((20000 * total_podiums + total_races) // (2 * total_races)) / 100.0 END AS podium_rate_pct,
       CASE WHEN wn > 0 THEN ((200 * ws + 10 * wn) // (20 * wn)) / 100.0 END AS avg_finish_position,
       championships
FROM agg
