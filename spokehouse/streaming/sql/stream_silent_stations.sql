SELECT station_id, fetched_at AS last_seen_at,
       lead(fetched_at) OVER (PARTITION BY station_id ORDER BY fetched_at) AS resumed_at
FROM $readings
QUALIFY coalesce(resumed_at, max(fetched_at) OVER ()) > fetched_at + INTERVAL 3 HOUR
