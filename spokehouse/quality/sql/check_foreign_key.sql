SELECT * FROM (
    SELECT station_id, city_id, created_date,
           station_id NOT IN (SELECT id FROM station_dim) AS missing_station,
           city_id NOT IN (SELECT id FROM city_dim) AS missing_city
    FROM station_facts
)
WHERE missing_station OR missing_city
