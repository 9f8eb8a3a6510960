SELECT r.station_id, r.created_date, r.bicycle_available, count(p.bicycle_available) AS n_values,
       avg(p.bicycle_available) AS avg_bikes, min(p.bicycle_available) AS min_bikes,
       max(p.bicycle_available) AS max_bikes
FROM statement_history r
JOIN statement_history p ON p.station_id = r.station_id AND r.created_date - p.created_date BETWEEN 0 AND 6
GROUP BY ALL
