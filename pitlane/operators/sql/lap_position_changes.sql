WITH ends AS (
    SELECT race_id, driver_id,
           arg_min(track_position, lap_number) AS first_position_raw,
           min(lap_number) AS first_lap, max(lap_number) AS last_lap
    FROM t_lap_times GROUP BY race_id, driver_id
),
firsts AS (
    SELECT e.race_id, e.driver_id, f.track_position AS first_position, l.track_position AS last_position
    FROM ends e
    JOIN t_lap_times f ON f.race_id = e.race_id AND f.driver_id = e.driver_id AND f.lap_number = e.first_lap
    JOIN t_lap_times l ON l.race_id = e.race_id AND l.driver_id = e.driver_id AND l.lap_number = e.last_lap
),
steps AS (
    SELECT cur.race_id, cur.driver_id,
           count(*) FILTER (WHERE cur.track_position < prev.track_position) AS laps_gaining,
           count(*) FILTER (WHERE cur.track_position > prev.track_position) AS laps_losing
    FROM t_lap_times cur
    JOIN t_lap_times prev ON prev.race_id = cur.race_id AND prev.driver_id = cur.driver_id
         AND prev.lap_number = cur.lap_number - 1
    WHERE cur.track_position IS NOT NULL AND prev.track_position IS NOT NULL
    GROUP BY cur.race_id, cur.driver_id
)
SELECT f.race_id, f.driver_id, f.first_position, f.last_position,
       f.first_position - f.last_position AS net_gain,
       coalesce(s.laps_gaining, 0) AS laps_gaining, coalesce(s.laps_losing, 0) AS laps_losing
FROM firsts f LEFT JOIN steps s ON s.race_id = f.race_id AND s.driver_id = f.driver_id
