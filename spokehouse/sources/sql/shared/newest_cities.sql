SELECT * FROM city_history WHERE created_date = (SELECT max(created_date) FROM city_history)
