WITH tallies AS (
    SELECT city_id, station_id, count(bicycle_available) AS n_days, count(*) FILTER (bicycle_available = 0) AS n_empty
    FROM station_facts
    GROUP BY ALL
)
SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY n_empty DESC, n_days, station_id)::INT AS place,
       station_id, name, n_days, n_empty, n_empty / n_days AS empty_share
FROM tallies LEFT JOIN station_dim ON id = station_id
WHERE n_empty > 0
QUALIFY place <= 3
