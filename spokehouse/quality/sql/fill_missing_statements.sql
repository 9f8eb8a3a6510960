WITH days AS (
    SELECT station_id,
           unnest(generate_series(min(created_date), max(created_date), INTERVAL 1 DAY))::DATE AS created_date
    FROM statement_history
    GROUP BY station_id
)
SELECT d.station_id, d.created_date, r.station_id IS NOT NULL AS observed,
       last_value(r.bicycle_available IGNORE NULLS) OVER so_far AS bicycle_available,
       last_value(r.bicycle_docks_available IGNORE NULLS) OVER so_far AS bicycle_docks_available,
       (d.created_date - max(d.created_date) FILTER (r.bicycle_available IS NOT NULL) OVER so_far)::INT
           AS bikes_age_days
FROM days d LEFT JOIN statement_history r ON r.station_id = d.station_id AND r.created_date = d.created_date
WINDOW so_far AS (PARTITION BY d.station_id ORDER BY d.created_date)
