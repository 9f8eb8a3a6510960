WITH hourly AS (
    SELECT station_id, date_trunc('hour', fetched_at) AS hour, arg_max(bikes, fetched_at) AS bikes
    FROM $readings
    WHERE capacity > 0 AND bikes BETWEEN 0 AND capacity
    GROUP BY ALL
)
SELECT d.id AS station_a, d.other_id AS station_b, d.distance_m, count(*) AS n_hours,
       count(*) FILTER ((a.bikes = 0) <> (b.bikes = 0)) AS n_one_empty,
       count(*) FILTER (a.bikes = 0 AND b.bikes = 0) AS n_both_empty,
       CASE WHEN min(a.bikes) = max(a.bikes) OR min(b.bikes) = max(b.bikes) THEN NULL
            WHEN abs(corr(a.bikes, b.bikes)) < 1e-12 THEN 0
            ELSE corr(a.bikes, b.bikes) END AS correlation
FROM $station_distances d
JOIN hourly a ON a.station_id = d.id
JOIN hourly b ON b.station_id = d.other_id AND b.hour = a.hour
WHERE d.id < d.other_id AND d.distance_m <= 500
GROUP BY d.id, d.other_id, d.distance_m
HAVING count(*) >= 24
