SELECT r.station_id, s.city_code AS city_id, r.bicycle_docks_available, r.bicycle_available,
       r.last_statement_date::TIMESTAMP AS last_statement_date, r.created_date
FROM statement_history r JOIN station_history s ON s.id = r.station_id AND s.created_date = r.created_date
WHERE s.city_code IN (SELECT id FROM $listed_cities)
