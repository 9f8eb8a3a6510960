WITH sizes AS (
    SELECT 'city_history' AS table_name, created_date, count(*) AS n FROM city_history GROUP BY ALL
    UNION ALL SELECT 'station_history', created_date, count(*) FROM station_history GROUP BY ALL
    UNION ALL SELECT 'statement_history', created_date, count(*) FROM statement_history GROUP BY ALL
), calendar AS (
    SELECT unnest(['city_history', 'station_history', 'statement_history']) AS table_name, day::DATE AS snapshot_date
    FROM (SELECT unnest(generate_series(min(created_date), max(created_date), INTERVAL 1 DAY)) AS day FROM sizes)
), counted AS (
    SELECT c.table_name, c.snapshot_date,
           coalesce(max(s.n) FILTER (s.created_date = c.snapshot_date), 0) AS n_rows,
           arg_max(s.n, s.created_date) FILTER (s.created_date < c.snapshot_date) AS previous_rows,
           max(s.created_date) AS newest
    FROM calendar c LEFT JOIN sizes s USING (table_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (newest),
       CASE WHEN n_rows = 0 THEN 'missing' WHEN n_rows < 0.8 * previous_rows THEN 'short' ELSE 'ok' END AS state,
       snapshot_date IS NOT DISTINCT FROM newest AS is_newest
FROM counted
