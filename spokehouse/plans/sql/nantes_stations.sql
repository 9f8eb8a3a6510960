SELECT record_id, station_id AS id, code, name, city_name, i.city_code, address, longitude, latitude, status,
       created_date, capacity AS capacitty
FROM $station_records r
LEFT JOIN $name_index i ON i.name_key = lower(r.city_name)
WHERE feed = 'nantes'
