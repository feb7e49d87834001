-- Serving-layer rows stated once in SQL; the per-query statements select from them.
-- Half-up rounding of a ratio s/n of whole numbers to k decimals is written
-- exactly as ((2 * 10^k * s + n) // (2 * n)) / 10^k.
v_driver_season AS (
    WITH agg AS (
        SELECT driver_id, season_year,
               count(*) AS races_entered,
               count(*) FILTER (WHERE finish_position = 1) AS wins,
               count(*) FILTER (WHERE finish_position <= 3) AS podiums,
               count(*) FILTER (WHERE grid_position = 1) AS poles,
               count(*) FILTER (WHERE is_dnf) AS dnfs,
               sum(coalesce(points, 0)) AS points_scored,
               sum(finish_position) AS fin_s, count(finish_position) AS fin_n,
               sum(grid_position) AS grid_s, count(grid_position) AS grid_n,
               count(*) FILTER (WHERE fastest_lap_number IS NOT NULL AND fastest_lap_speed IS NOT NULL) AS fastest_laps
        FROM t_season_results
        GROUP BY driver_id, season_year
    ),
    last_team AS (
        SELECT driver_id, season_year, constructor_id
        FROM t_season_results
        QUALIFY row_number() OVER (
            PARTITION BY driver_id, season_year
            ORDER BY race_date DESC NULLS LAST, race_id DESC, result_id DESC) = 1
    )
    SELECT a.driver_id, a.season_year, d.full_name, d.nationality, c.constructor_name,
           CASE WHEN c.constructor_name IS NOT NULL THEN c.constructor_id END AS last_constructor_id,
           a.races_entered, a.wins, a.podiums, a.poles, a.dnfs,
           CAST(a.points_scored AS DOUBLE) AS points_scored,
           CASE WHEN a.fin_n > 0 THEN ((20 * a.fin_s + a.fin_n) // (2 * a.fin_n)) / 10.0 END AS avg_finish_position,
           CASE WHEN a.grid_n > 0 THEN ((20 * a.grid_s + a.grid_n) // (2 * a.grid_n)) / 10.0 END AS avg_grid_position,
           a.fastest_laps,
           f.championship_position,
           f.championship_points
    FROM agg a
    JOIN t_drivers d ON d.driver_id = a.driver_id
    LEFT JOIN last_team lt ON lt.driver_id = a.driver_id AND lt.season_year = a.season_year
    LEFT JOIN t_constructors c ON c.constructor_id = lt.constructor_id
    LEFT JOIN t_driver_final f ON f.driver_id = a.driver_id AND f.season_year = a.season_year
),
v_constructor_season AS (
    WITH agg AS (
        SELECT constructor_id, season_year,
               count(DISTINCT race_id) AS races_entered,
               count(*) FILTER (WHERE finish_position = 1) AS wins,
               count(*) FILTER (WHERE finish_position <= 3) AS podiums,
               count(*) FILTER (WHERE grid_position = 1) AS poles,
               count(*) FILTER (WHERE is_dnf) AS dnfs,
               sum(coalesce(points, 0)) AS points_scored,
               count(DISTINCT driver_id) AS drivers_used
        FROM t_season_results
        GROUP BY constructor_id, season_year
    )
    SELECT a.constructor_id, a.season_year, c.constructor_name, c.nationality,
           a.races_entered, a.wins, a.podiums, a.poles, a.dnfs,
           CAST(a.points_scored AS DOUBLE) AS points_scored, a.drivers_used,
           f.championship_position, f.championship_points
    FROM agg a
    JOIN t_constructors c ON c.constructor_id = a.constructor_id
    LEFT JOIN t_constructor_final f ON f.constructor_id = a.constructor_id AND f.season_year = a.season_year
),
v_constructor_profile AS (
    WITH agg AS (
        SELECT constructor_id,
               min(season_year) AS first_season_year,
               max(season_year) AS last_season_year,
               count(DISTINCT season_year) AS seasons_raced,
               count(DISTINCT result_id) AS total_race_entries,
               count(*) FILTER (WHERE position_order = 1) AS total_wins,
               count(*) FILTER (WHERE position_order <= 3) AS total_podiums,
               count(*) FILTER (WHERE grid_position = 1) AS total_poles,
               count(*) FILTER (WHERE fastest_lap_rank = '1') AS total_fastest_laps,
               sum(coalesce(points, 0)) AS total_career_points,
               count(DISTINCT driver_id) AS total_drivers_fielded
        FROM t_season_results
        GROUP BY constructor_id
    ),
    last_standing AS (
        SELECT s.constructor_id, ra.season_year, s.position
        FROM t_constructor_standings s JOIN t_races ra ON ra.race_id = s.race_id
        QUALIFY row_number() OVER (
            PARTITION BY s.constructor_id, ra.season_year
            ORDER BY ra.round_number DESC, ra.race_id DESC) = 1
    ),
    titles AS (
        SELECT constructor_id, count(*) FILTER (WHERE position = 1) AS n
        FROM last_standing GROUP BY constructor_id
    )
    SELECT a.constructor_id, c.constructor_ref, c.constructor_name AS name, c.nationality,
           c.url AS wikipedia_url, a.first_season_year, a.last_season_year, a.seasons_raced,
           a.total_race_entries, a.total_wins, a.total_podiums, a.total_poles,
           a.total_fastest_laps, CAST(a.total_career_points AS DOUBLE) AS total_career_points,
           coalesce(t.n, 0) AS constructor_championships, a.total_drivers_fielded
    FROM agg a
    JOIN t_constructors c ON c.constructor_id = a.constructor_id
    LEFT JOIN titles t ON t.constructor_id = a.constructor_id
),
v_circuit AS (
    WITH held AS (
        SELECT circuit_id, count(DISTINCT race_id) AS total_races_held,
               min(season_year) AS first_race_year, max(season_year) AS last_race_year
        FROM t_races GROUP BY circuit_id
    ),
    wins AS (
        SELECT circuit_id, driver_id, count(*) AS n
        FROM t_season_results WHERE finish_position = 1
        GROUP BY circuit_id, driver_id
    ),
    top AS (
        SELECT circuit_id, driver_id, n FROM wins
        QUALIFY row_number() OVER (PARTITION BY circuit_id ORDER BY n DESC, driver_id ASC) = 1
    ),
    pits AS (
        SELECT ra.circuit_id, avg(p.stop_number) AS v
        FROM t_pit_stops p JOIN t_races ra ON ra.race_id = p.race_id GROUP BY ra.circuit_id
    ),
    laps AS (
        SELECT ra.circuit_id, avg(l.lap_time_ms) AS v
        FROM t_lap_times l JOIN t_races ra ON ra.race_id = l.race_id GROUP BY ra.circuit_id
    )
    SELECT c.circuit_id, c.circuit_name, c.city, c.country, c.altitude,
           h.total_races_held, h.first_race_year, h.last_race_year,
           d.full_name AS most_wins_driver, top.n AS most_wins_count,
           pits.v AS avg_pit_stops_per_race, laps.v AS avg_lap_time_ms
    FROM t_circuits c
    JOIN held h ON h.circuit_id = c.circuit_id
    LEFT JOIN top ON top.circuit_id = c.circuit_id
    LEFT JOIN t_drivers d ON d.driver_id = top.driver_id
    LEFT JOIN pits ON pits.circuit_id = c.circuit_id
    LEFT JOIN laps ON laps.circuit_id = c.circuit_id
),
v_head_to_head AS (
    WITH rr AS (
        SELECT race_id, season_year, constructor_id, driver_id, finish_position, is_dnf
        FROM t_season_results
    ),
    pairs AS (
        SELECT a.season_year, a.constructor_id, a.driver_id AS da, b.driver_id AS db,
               (NOT a.is_dnf AND NOT b.is_dnf) AS valid,
               (NOT a.is_dnf AND NOT b.is_dnf AND a.finish_position < b.finish_position) AS a_ahead,
               (NOT a.is_dnf AND NOT b.is_dnf AND b.finish_position < a.finish_position) AS b_ahead,
               qa.qualify_position AS qpa, qb.qualify_position AS qpb
        FROM rr a
        JOIN rr b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
        LEFT JOIN t_qualifying qa ON qa.race_id = a.race_id AND qa.driver_id = a.driver_id
        LEFT JOIN t_qualifying qb ON qb.race_id = b.race_id AND qb.driver_id = b.driver_id
    ),
    agg AS (
        SELECT da, db, constructor_id, season_year,
               count(*) FILTER (WHERE valid) AS races_compared,
               count(*) FILTER (WHERE a_ahead) AS a_ahead,
               count(*) FILTER (WHERE b_ahead) AS b_ahead,
               count(*) FILTER (WHERE qpa IS NOT NULL AND qpb IS NOT NULL) AS quali_compared,
               count(*) FILTER (WHERE qpa < qpb) AS a_quali,
               count(*) FILTER (WHERE qpb < qpa) AS b_quali
        FROM pairs GROUP BY da, db, constructor_id, season_year
    ),
    pts AS (
        SELECT season_year, constructor_id, driver_id, sum(points) AS p
        FROM t_season_results GROUP BY season_year, constructor_id, driver_id
    )
    SELECT agg.da AS driver_a_id, dA.full_name AS driver_a_name,
           agg.db AS driver_b_id, dB.full_name AS driver_b_name,
           agg.constructor_id, c.constructor_name, agg.season_year AS season,
           agg.races_compared, agg.a_ahead AS driver_a_finished_ahead_count,
           agg.b_ahead AS driver_b_finished_ahead_count, agg.quali_compared AS quali_races_compared,
           agg.a_quali AS driver_a_quali_ahead_count, agg.b_quali AS driver_b_quali_ahead_count,
           CAST(coalesce(pa.p, 0) AS DOUBLE) AS driver_a_team_points,
           CAST(coalesce(pb.p, 0) AS DOUBLE) AS driver_b_team_points
    FROM agg
    JOIN t_drivers dA ON dA.driver_id = agg.da
    JOIN t_drivers dB ON dB.driver_id = agg.db
    JOIN t_constructors c ON c.constructor_id = agg.constructor_id
    LEFT JOIN pts pa ON pa.season_year = agg.season_year AND pa.constructor_id = agg.constructor_id AND pa.driver_id = agg.da
    LEFT JOIN pts pb ON pb.season_year = agg.season_year AND pb.constructor_id = agg.constructor_id AND pb.driver_id = agg.db
),
v_schedule AS (
    WITH win AS (
        SELECT race_id, driver_id, constructor_id FROM t_results WHERE position_order = 1
        QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY result_id) = 1
    )
    SELECT r.*, c.circuit_ref, c.circuit_name, c.city AS circuit_location, c.country AS circuit_country,
           c.latitude AS circuit_lat, c.longitude AS circuit_lng, c.url AS circuit_url,
           CASE WHEN r.race_date IS NULL THEN 'unknown'
                WHEN r.race_date < DATE '2024-06-30' THEN 'completed'
                WHEN r.race_date = DATE '2024-06-30' THEN 'today'
                ELSE 'upcoming' END AS race_status,
           d.full_name AS winner_name, k.constructor_name AS winner_constructor
    FROM t_races r
    JOIN t_circuits c ON c.circuit_id = r.circuit_id
    LEFT JOIN win w ON w.race_id = r.race_id
    LEFT JOIN t_drivers d ON d.driver_id = w.driver_id
    LEFT JOIN t_constructors k ON k.constructor_id = w.constructor_id
),
v_qualifying AS (
    WITH grid AS (
        SELECT race_id, driver_id, grid_position FROM t_results
        QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1
    )
    SELECT q.qualify_id, q.race_id, r.season_year, r.race_name, r.race_date, r.quali_day AS qualifying_date,
           q.qualify_position, q.driver_number, q.driver_id, d.code AS driver_code,
           d.full_name AS driver_name, d.nationality AS driver_nationality,
           q.constructor_id, c.constructor_name, q.q1_time, q.q2_time, q.q3_time,
           coalesce(q.q3_time, q.q2_time, q.q1_time) AS best_qualifying_time,
           q.best_session, g.grid_position
    FROM t_qualifying q
    JOIN t_races r ON r.race_id = q.race_id
    JOIN t_drivers d ON d.driver_id = q.driver_id
    JOIN t_constructors c ON c.constructor_id = q.constructor_id
    LEFT JOIN grid g ON g.race_id = q.race_id AND g.driver_id = q.driver_id
),
v_detail AS (
    WITH wt AS (
        SELECT race_id, min(race_time_ms) AS wt FROM t_results WHERE finish_position = 1 GROUP BY race_id
    )
    SELECT r.result_id, r.race_id, ra.season_year AS season, ra.round_number AS round,
           ra.race_name, ra.race_date, c.circuit_name, c.country AS circuit_country,
           r.driver_id, d.code AS driver_code, d.full_name AS driver_name,
           d.nationality AS driver_nationality, d.number AS permanent_number,
           r.constructor_id, k.constructor_name, r.grid_position, r.finish_position,
           r.position_text, r.position_order, r.points, r.laps_completed, r.race_time_ms,
           r.race_time_text AS race_time_formatted,
           CASE WHEN r.finish_position = 1 OR r.race_time_ms IS NULL OR wt.wt IS NULL THEN NULL
                ELSE r.race_time_ms - wt.wt END AS gap_to_leader_ms,
           r.fastest_lap_number, r.fastest_lap_time, r.fastest_lap_speed,
           coalesce(r.fastest_lap_rank = '1', false) AS is_fastest_lap,
           r.is_dnf, r.status_id, s.status AS status_description
    FROM t_results_wide r
    JOIN t_races ra ON ra.race_id = r.race_id
    JOIN t_circuits c ON c.circuit_id = ra.circuit_id
    JOIN t_drivers d ON d.driver_id = r.driver_id
    JOIN t_constructors k ON k.constructor_id = r.constructor_id
    LEFT JOIN wt ON wt.race_id = r.race_id
    LEFT JOIN t_status s ON s.status_id = r.status_id
),
v_progression_drivers AS (
    WITH per_race AS (
        SELECT season_year, round_number, race_id, driver_id, sum(coalesce(points, 0)) AS race_points
        FROM t_season_results GROUP BY season_year, round_number, race_id, driver_id
    ),
    cum AS (
        SELECT *, sum(race_points) OVER (
            PARTITION BY season_year, driver_id ORDER BY round_number, race_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
        FROM per_race
    )
    SELECT season_year AS season, round_number AS round, race_id, driver_id,
           CAST(race_points AS DOUBLE) AS race_points, CAST(cumulative_points AS DOUBLE) AS cumulative_points,
           CAST(rank() OVER (PARTITION BY race_id ORDER BY cumulative_points DESC) AS INTEGER) AS standing_rank
    FROM cum
)
