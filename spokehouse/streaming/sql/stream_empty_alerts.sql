WITH ordered AS (
    SELECT station_id, fetched_at, bikes, lead(fetched_at) OVER by_time AS next_at,
           count(*) FILTER (bikes <> 0) OVER by_time AS stocked_so_far
    FROM $readings
    WHERE bikes IS NOT NULL
    WINDOW by_time AS (PARTITION BY station_id ORDER BY fetched_at)
)
SELECT station_id, min(fetched_at) AS empty_since, list(fetched_at ORDER BY fetched_at)[3] AS alerted_at,
       last(next_at ORDER BY fetched_at) AS cleared_at
FROM ordered
WHERE bikes = 0
GROUP BY station_id, stocked_so_far
HAVING count(*) >= 3
