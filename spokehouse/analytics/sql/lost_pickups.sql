WITH steps AS (
    SELECT station_id, fetched_at::DATE AS service_date, isodow(fetched_at) > 5 AS is_weekend, hour(fetched_at) AS hour,
           bikes, lead(bikes) OVER w AS next_bikes,
           date_diff('microsecond', fetched_at, lead(fetched_at) OVER w) // 1000000 AS seconds
    FROM $readings
    WHERE bikes >= 0
    WINDOW w AS (PARTITION BY station_id ORDER BY fetched_at)
    QUALIFY lead(fetched_at) OVER w <= fetched_at + INTERVAL 2 HOUR
), rates AS (
    SELECT station_id, is_weekend, hour, sum(greatest(bikes - next_bikes, 0)) / nullif(sum(seconds), 0) AS rate
    FROM steps
    WHERE bikes > 0
    GROUP BY ALL
), rated AS (
    SELECT *, if(bikes = 0 AND next_bikes = 0, seconds, 0) AS empty_for
    FROM steps LEFT JOIN rates USING (station_id, is_weekend, hour)
)
SELECT station_id, service_date, sum(greatest(bikes - next_bikes, 0))::BIGINT AS pickups,
       sum(empty_for)::BIGINT AS empty_seconds, sum(if(rate IS NULL, empty_for, 0))::BIGINT AS unrated_seconds,
       coalesce(sum(rate * empty_for), 0) AS lost_pickups
FROM rated
GROUP BY ALL
HAVING sum(empty_for) > 0
