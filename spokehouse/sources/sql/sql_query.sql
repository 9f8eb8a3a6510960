SELECT d.id AS city_id, d.name AS old_name,
       (SELECT c.name FROM $newest_cities c WHERE c.id = d.id) AS new_name,
       (SELECT count(DISTINCT f.station_id) FROM station_facts f JOIN station_dim s ON s.id = f.station_id
        WHERE f.city_id = d.id) AS stations_then,
       (SELECT count(*) FROM $newest_stations s WHERE s.city_code = d.id) AS stations_now,
       (SELECT sum(r.bicycle_available)::BIGINT FROM $newest_stations s JOIN $newest_statements r ON r.station_id = s.id
        WHERE s.city_code = d.id) AS bikes_now
FROM city_dim d
WHERE d.id IN (SELECT city_id FROM station_facts)
