SELECT id AS city_code, name AS city_name, max(created_date) AS last_seen FROM city_history GROUP BY ALL
