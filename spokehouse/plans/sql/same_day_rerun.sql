SELECT station_id, city_code AS city_id, docks AS bicycle_docks_available, bikes AS bicycle_available,
       report_day::TIMESTAMP AS last_statement_date, created_date
FROM $readings
WHERE feed = 'paris' AND poll_is_complete AND city_code IN (SELECT id FROM $listed_cities)
QUALIFY row_number() OVER (PARTITION BY station_id, city_code, created_date ORDER BY fetched_at DESC) = 1
