WITH totals AS (
    SELECT constructor_id, season_year, count(*) AS entries, count(*) FILTER (WHERE is_dnf) AS dnfs
    FROM t_season_results GROUP BY constructor_id, season_year
),
status_counts AS (
    SELECT constructor_id, season_year, status_id, count(*) AS n
    FROM t_season_results WHERE is_dnf
    GROUP BY constructor_id, season_year, status_id
),
top AS (
    SELECT * FROM status_counts
    QUALIFY row_number() OVER (PARTITION BY constructor_id, season_year ORDER BY n DESC, status_id ASC) = 1
)
SELECT t.constructor_id, t.season_year AS season, t.entries, t.dnfs,
       t.dnfs / t.entries AS dnf_share, top.status_id AS top_dnf_status_id, s.status AS top_dnf_status
FROM totals t
LEFT JOIN top ON top.constructor_id = t.constructor_id AND top.season_year = t.season_year
LEFT JOIN t_status s ON s.status_id = top.status_id
