SELECT floor(s.longitude::DOUBLE * 128)::INT AS cell_x, floor(s.latitude::DOUBLE * 128)::INT AS cell_y,
       count(DISTINCT s.id) AS n_stations, count(*) AS n_statements, avg(r.bicycle_available) AS avg_bikes,
       count(*) FILTER (r.bicycle_available = 0) / count(*) AS empty_share
FROM statement_history r JOIN $located_history s ON s.id = r.station_id AND s.created_date = r.created_date
WHERE r.bicycle_available IS NOT NULL
GROUP BY ALL
