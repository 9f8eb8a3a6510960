SELECT * FROM station_history WHERE created_date = (SELECT max(created_date) FROM station_history)
