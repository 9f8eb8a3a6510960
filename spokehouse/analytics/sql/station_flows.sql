WITH steps AS (
    SELECT station_id, fetched_at, lag(fetched_at) OVER by_time AS previous_at, bikes - lag(bikes) OVER by_time AS rise
    FROM $readings
    WHERE bikes >= 0
    WINDOW by_time AS (PARTITION BY station_id ORDER BY fetched_at)
)
SELECT station_id, fetched_at::DATE AS flow_date, count(*) AS n_steps,
       sum(greatest(-rise, 0))::BIGINT AS pickups, sum(greatest(rise, 0))::BIGINT AS dropoffs
FROM steps
WHERE fetched_at <= previous_at + INTERVAL 2 HOUR
GROUP BY ALL
