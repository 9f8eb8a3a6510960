WITH falls AS (
    SELECT city_code, fetched_at, lag(bikes) OVER w - bikes AS fall
    FROM $located_readings
    WHERE bikes >= 0
    WINDOW w AS (PARTITION BY station_id ORDER BY fetched_at)
    QUALIFY fall > 0 AND lag(fetched_at) OVER w >= fetched_at - INTERVAL 2 HOUR AND city_code IS NOT NULL
), hourly AS (
    SELECT city_code, fetched_at::DATE AS service_date, hour(fetched_at)::INT AS hour, sum(fall) AS n
    FROM falls
    GROUP BY ALL
)
SELECT city_code, service_date, sum(n)::BIGINT AS pickups, first(hour ORDER BY n DESC, hour) AS peak_hour,
       max(n) / sum(n) AS peak_share
FROM hourly
GROUP BY city_code, service_date
