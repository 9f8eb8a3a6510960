SELECT station_id, isodow(fetched_at) >= 6 AS is_weekend, hour(fetched_at)::INT AS hour_of_day,
       count(*) AS n_readings, avg(bikes) AS avg_bikes, sum(bikes) / sum(capacity) AS occupancy
FROM $readings
WHERE capacity > 0 AND bikes BETWEEN 0 AND capacity
GROUP BY ALL
