WITH periods AS (
    SELECT station_id, bikes, date_trunc('second', fetched_at) AS held_from,
           date_trunc('second', least(lead(fetched_at) OVER (PARTITION BY station_id ORDER BY fetched_at),
                                      fetched_at + INTERVAL 2 HOUR)) AS held_to
    FROM $readings
    WHERE bikes >= 0
), parts AS (
    SELECT *, date_diff('second', greatest(held_from, day::TIMESTAMP), least(held_to, (day + 1)::TIMESTAMP)) AS held
    FROM (SELECT *, unnest([held_from::DATE, held_from::DATE + 1]) AS day FROM periods)
)
SELECT station_id, day AS service_date, sum(held)::BIGINT AS covered_seconds,
       sum(if(bikes = 0, held, 0))::BIGINT AS empty_seconds, sum(held * bikes) / sum(held) AS avg_bikes
FROM parts
WHERE held > 0
GROUP BY ALL
