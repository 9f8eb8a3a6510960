-- The station rows of all days that have a usable position. Parquet statistics ignore NaN, so it is ruled out by name.
SELECT *, radians(longitude::DOUBLE) AS lon, radians(latitude::DOUBLE) AS lat,
       created_date = (SELECT max(created_date) FROM station_history) AS is_current
FROM station_history
WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AND (longitude <> 0 OR latitude <> 0)
  AND (longitude + latitude)::VARCHAR NOT LIKE '%nan'
