WITH usual AS (
    SELECT id, longitude AS usual_longitude, latitude AS usual_latitude, count(*) AS days_there,
           radians(longitude::DOUBLE) AS lon, radians(latitude::DOUBLE) AS lat
    FROM $located_history
    GROUP BY id, longitude, latitude
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, max(created_date) DESC) = 1
), both_ways AS (
    SELECT *, unnest([false, true]) AS is_swapped, unnest([longitude, latitude])::DOUBLE AS x,
           unnest([latitude, longitude])::DOUBLE AS y
    FROM $newest_stations LEFT JOIN usual USING (id)
), measured AS (
    SELECT *, CASE WHEN x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 AND (x <> 0 OR y <> 0) AND lon IS NOT NULL
                   THEN round(2 * 6371000 * asin(least(1, sqrt(
                       sin((radians(y) - lat) / 2) ^ 2
                       + cos(lat) * cos(radians(y)) * sin((radians(x) - lon) / 2) ^ 2)))) END AS shift_m
    FROM both_ways
), judged AS (
    SELECT id, longitude, latitude, usual_longitude, usual_latitude, days_there,
           min(shift_m) FILTER (NOT is_swapped) AS as_given, min(shift_m) FILTER (is_swapped) AS swapped
    FROM measured
    GROUP BY ALL
)
SELECT id AS station_id,
       CASE WHEN swapped <= 5000 THEN 'swapped' WHEN as_given IS NULL THEN 'unusable' ELSE 'far_from_usual' END AS fault,
       longitude, latitude, usual_longitude, usual_latitude, coalesce(days_there, 0) AS days_there
FROM judged
WHERE as_given IS NULL OR as_given > 5000
