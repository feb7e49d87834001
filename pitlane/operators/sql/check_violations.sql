SELECT 'head_to_head_driver_order' AS check_name, count(*) FILTER (WHERE driver_a_id >= driver_b_id) AS violations FROM v_head_to_head
UNION ALL
SELECT 'best_session_domain', count(*) FILTER (WHERE best_session IS NULL OR best_session NOT IN ('Q1', 'Q2', 'Q3')) FROM t_qualifying
