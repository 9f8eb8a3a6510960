WITH numbered AS (
    SELECT *, lead(fetched_at) OVER w AS next_at,
           row_number() OVER w - row_number() OVER (PARTITION BY station_id, bikes, docks ORDER BY fetched_at) AS spell
    FROM $readings
    WHERE bikes >= 0
    WINDOW w AS (PARTITION BY station_id ORDER BY fetched_at)
)
SELECT station_id, min(fetched_at) AS frozen_since, max(fetched_at) AS frozen_until,
       last(next_at ORDER BY fetched_at) AS thawed_at, count(*) AS n_readings, bikes, docks
FROM numbered
GROUP BY station_id, bikes, docks, spell
HAVING n_readings >= 6 AND frozen_until >= frozen_since + INTERVAL 12 HOUR
