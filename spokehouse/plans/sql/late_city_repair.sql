SELECT r.station_id, s.city_code AS city_id, r.bicycle_docks_available, r.bicycle_available,
       r.last_statement_date::TIMESTAMP AS last_statement_date, r.created_date, c.city_known_on
FROM statement_history r
JOIN station_history s ON s.id = r.station_id AND s.created_date = r.created_date
JOIN (SELECT id, min(created_date) AS city_known_on FROM city_history GROUP BY id) c ON c.id = s.city_code
WHERE c.city_known_on > r.created_date AND NOT regexp_full_match(s.city_code, '0+')
