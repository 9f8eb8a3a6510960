WITH pairs AS (
    SELECT r.*, r.bicycle_available::BIGINT + r.bicycle_docks_available - s.capacitty AS excess
    FROM statement_history r JOIN station_history s ON s.id = r.station_id AND s.created_date = r.created_date
)
SELECT station_id, count(*) AS n_days, count(*) FILTER (excess > 0) AS n_over, count(*) FILTER (excess < 0) AS n_under,
       count(*) FILTER (bicycle_available < 0 OR bicycle_docks_available < 0) AS n_negative,
       max(excess) AS max_excess, coalesce(-sum(excess) FILTER (excess < 0), 0)::BIGINT AS lost_dock_days
FROM pairs
WHERE excess IS NOT NULL
GROUP BY station_id
