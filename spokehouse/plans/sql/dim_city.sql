SELECT * FROM $refreshed_city_dim
