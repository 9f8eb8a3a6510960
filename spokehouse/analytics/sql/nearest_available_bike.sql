WITH pairs AS (
    SELECT r.station_id, r.created_date, r.bicycle_available AS bikes, s.lon, s.lat
    FROM statement_history r JOIN $located_history s ON s.id = r.station_id AND s.created_date = r.created_date
), walks AS (
    SELECT a.station_id, a.created_date, b.station_id AS alternative_id, b.bikes AS alternative_bikes,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2))))::INT
               AS distance_m
    FROM pairs a JOIN pairs b ON b.created_date = a.created_date AND abs(b.lat - a.lat) < 0.0002
    WHERE a.bikes = 0 AND b.bikes > 0
), shortest AS (
    SELECT * FROM walks
    WHERE distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY station_id, created_date ORDER BY distance_m, alternative_id) = 1
)
SELECT station_id, created_date, alternative_id, distance_m, alternative_bikes
FROM pairs LEFT JOIN shortest USING (station_id, created_date)
WHERE bikes = 0
