SELECT id, name, nb_inhabitants FROM $newest_cities
UNION ALL
SELECT * FROM city_dim WHERE id NOT IN (SELECT id FROM $newest_cities)
