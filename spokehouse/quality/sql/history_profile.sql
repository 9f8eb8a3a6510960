WITH cells AS (
    SELECT unnest(['id', 'code', 'name', 'city_name', 'city_code', 'address', 'status']) AS column_name,
           unnest([id, code, name, city_name, city_code, address, status]) AS value
    FROM station_history
), counted AS (
    SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (regexp_full_match(value, ' *')), 0)::BIGINT AS n_blank,
       count(value) AS n_distinct,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT unnest(['id', 'code', 'name', 'city_name', 'city_code', 'address', 'status']) AS column_name)
LEFT JOIN counted USING (column_name)
GROUP BY column_name
