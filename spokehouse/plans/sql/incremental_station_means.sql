WITH fresh AS (
    SELECT r.station_id, s.city_code AS city_id, r.created_date, r.bicycle_available
    FROM statement_history r
    JOIN station_history s ON s.id = r.station_id AND s.created_date = r.created_date
    WHERE NOT regexp_full_match(s.city_code, '0+')
), facts AS (
    SELECT station_id, bicycle_available FROM fresh
    UNION ALL
    SELECT station_id, bicycle_available FROM station_facts ANTI JOIN fresh USING (station_id, city_id, created_date)
)
SELECT station_id, count(*) AS n_facts, count(bicycle_available) AS n_values,
       sum(bicycle_available)::BIGINT AS sum_bikes, avg(bicycle_available) AS avg_bikes
FROM facts
GROUP BY station_id
