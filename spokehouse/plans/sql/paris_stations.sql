SELECT record_id, station_id AS id, code, name, city_name, city_code, address, longitude, latitude, status,
       created_date, capacity AS capacitty
FROM $station_records
WHERE feed = 'paris'
