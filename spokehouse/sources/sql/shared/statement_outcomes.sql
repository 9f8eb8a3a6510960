-- What a load on its own day would have made of each statement.
WITH in_force AS (
    SELECT d.created_date,
           (SELECT max(created_date) FROM station_history s WHERE s.created_date <= d.created_date) AS station_day,
           (SELECT max(created_date) FROM city_history c WHERE c.created_date <= d.created_date) AS city_day
    FROM (SELECT DISTINCT created_date FROM statement_history) d
)
SELECT r.*, s.city_code AS city_id,
       CASE WHEN s.id IS NULL THEN 'no_station'
            WHEN s.city_code IS NULL THEN 'null_city_code'
            WHEN regexp_full_match(s.city_code, '0+') THEN 'zero_city_code'
            WHEN c.id IS NULL THEN 'unknown_city'
            ELSE 'loaded' END AS outcome
FROM statement_history r
JOIN in_force f ON f.created_date = r.created_date
LEFT JOIN station_history s ON s.id = r.station_id AND s.created_date = f.station_day
LEFT JOIN city_history c ON c.id = s.city_code AND c.created_date = f.city_day
