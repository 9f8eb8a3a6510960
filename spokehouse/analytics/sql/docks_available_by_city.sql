SELECT c.name, sum(f.bicycle_docks_available)::BIGINT AS sum_bicycle_docks_available
FROM $refreshed_facts f
JOIN $refreshed_city_dim c ON c.id = f.city_id
WHERE f.created_date IN (SELECT created_date FROM $newest_stations)
  AND lower(c.name) IN ('paris', 'nantes', 'vincennes')
GROUP BY c.id, c.name
