WITH states AS (
    SELECT station_id, fetched_at,
           CASE WHEN bikes = 0 AND docks = 0 THEN 'out' WHEN bikes = 0 THEN 'empty'
                WHEN docks = 0 THEN 'full' ELSE 'normal' END AS state
    FROM $readings
    WHERE bikes IS NOT NULL AND docks IS NOT NULL
), islands AS (
    SELECT *, lead(fetched_at) OVER (PARTITION BY station_id ORDER BY fetched_at) AS next_at,
           row_number() OVER (PARTITION BY station_id ORDER BY fetched_at)
           - row_number() OVER (PARTITION BY station_id, state ORDER BY fetched_at) AS island
    FROM states
)
SELECT station_id, min(fetched_at) AS started_at, state, last(next_at ORDER BY fetched_at) AS ended_at,
       count(*) AS n_readings
FROM islands
WHERE state <> 'normal'
GROUP BY station_id, state, island
