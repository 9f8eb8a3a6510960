WITH totals AS (
    SELECT table_name, coalesce(created_date::VARCHAR, 'all') AS snapshot, count(*) AS n_rows,
           sum(coalesce(nb_inhabitants, capacitty, bicycle_available))::BIGINT AS total
    FROM $daily_load_tables
    GROUP BY ALL
)
SELECT * FROM totals
UNION ALL
SELECT name, 'all', 0, NULL FROM (VALUES ('city_dim'), ('station_dim')) dimensions(name)
WHERE name NOT IN (SELECT table_name FROM totals)
