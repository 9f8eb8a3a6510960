-- The haversine distance between every two current stations whose latitudes are within about two kilometres.
SELECT a.id, a.name, b.id AS other_id, b.name AS other_name, b.city_code AS other_city_code,
       round(2 * 6371000 * asin(least(1, sqrt(
           sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2))))::INT AS distance_m
FROM $located_history a
JOIN $located_history b ON b.lat BETWEEN a.lat - 0.0004 AND a.lat + 0.0004
WHERE a.is_current AND b.is_current AND a.id <> b.id
