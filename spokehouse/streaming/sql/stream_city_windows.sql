WITH memberships AS (
    SELECT i.city_code, r.bikes, date_trunc('hour', r.reported_at) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM $station_records r JOIN $name_index i ON i.name_key = lower(r.city_name)
    WHERE r.feed = 'nantes' AND r.bikes IS NOT NULL
      AND r.reported_at BETWEEN r.fetched_at - INTERVAL 3 HOUR AND r.fetched_at
)
SELECT city_code, window_start, count(*) AS n_records, count(*) FILTER (bikes = 0) AS n_empty, avg(bikes) AS avg_bikes
FROM memberships
GROUP BY ALL
