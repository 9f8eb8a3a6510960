SELECT id, code, name, address, longitude, latitude, status, capacitty FROM $newest_stations
UNION ALL
SELECT * FROM station_dim WHERE id NOT IN (SELECT id FROM $newest_stations)
