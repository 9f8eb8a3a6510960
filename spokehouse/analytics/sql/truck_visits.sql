WITH around AS (
    SELECT *, if(lag(fetched_at) OVER w >= fetched_at - INTERVAL 2 HOUR, lag(bikes) OVER w, NULL) AS earlier,
              if(lead(fetched_at) OVER w <= fetched_at + INTERVAL 2 HOUR, lead(bikes) OVER w, NULL) AS later,
              greatest(8, capacity * 0.6::DOUBLE) AS jump
    FROM $readings
    WHERE capacity > 0 AND bikes BETWEEN 0 AND capacity
    WINDOW w AS (PARTITION BY station_id ORDER BY fetched_at)
), trusted AS (
    SELECT *, if(lag(fetched_at) OVER v >= fetched_at - INTERVAL 2 HOUR, lag(bikes) OVER v, NULL) AS bikes_before
    FROM around
    WHERE (abs(bikes - earlier) >= jump AND later = earlier) IS NOT TRUE
    WINDOW v AS (PARTITION BY station_id ORDER BY fetched_at)
)
SELECT station_id, fetched_at AS noticed_at, if(bikes > bikes_before, 'delivery', 'collection') AS kind,
       bikes_before, bikes AS bikes_after, capacity
FROM trusted
WHERE abs(bikes - bikes_before) >= jump
