SELECT s.city_code, row_number() OVER (PARTITION BY s.city_code ORDER BY s.id)::INT AS feature_number,
       s.id AS station_id, s.name, r.bicycle_available AS bikes, s.longitude, s.latitude
FROM $located_history s
LEFT JOIN $newest_statements r ON r.station_id = s.id
WHERE s.is_current AND NOT regexp_full_match(s.city_code, '0+')
