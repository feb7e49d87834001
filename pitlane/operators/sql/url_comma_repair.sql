SELECT 'circuits' AS table_name, 'url' AS column_name, count(*) AS rows_total,
       count(*) FILTER (WHERE contains(url, ',_')) AS rows_fixed
FROM circuits
UNION ALL
SELECT 'drivers', 'url', count(*), count(*) FILTER (WHERE contains(url, ',_')) FROM drivers
