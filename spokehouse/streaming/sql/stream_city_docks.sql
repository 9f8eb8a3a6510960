WITH states AS (
    SELECT * FROM $readings
    WHERE feed = 'paris'
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC) = 1
)
SELECT c.id AS city_id, c.name, count(*) AS n_stations, sum(s.docks)::BIGINT AS free_docks,
       sum(s.bikes)::BIGINT AS bikes, max(s.fetched_at) AS updated_at
FROM states s JOIN $listed_cities c ON c.id = s.city_code
GROUP BY ALL
