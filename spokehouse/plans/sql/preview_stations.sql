SELECT * FROM station_history ORDER BY id, created_date LIMIT 5
