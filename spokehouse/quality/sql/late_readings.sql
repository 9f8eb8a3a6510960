SELECT *, (epoch_us(newest_before) - epoch_us(fetched_at)) // 1000000 AS late_seconds
FROM (
    SELECT station_id, record_id, fetched_at,
           max(fetched_at) OVER (PARTITION BY station_id ORDER BY record_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM $station_records
    WHERE station_id IS NOT NULL
)
WHERE newest_before > fetched_at
