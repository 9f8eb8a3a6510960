WITH steps AS (
    SELECT id, created_date, lag(name) OVER by_day AS old_name, name AS new_name,
           lag(nb_inhabitants) OVER by_day AS old_inhabitants, nb_inhabitants AS new_inhabitants
    FROM city_history
    WINDOW by_day AS (PARTITION BY id ORDER BY created_date)
    QUALIFY row_number() OVER by_day > 1
)
SELECT *, (SELECT count(*) FROM station_history s
           WHERE s.city_code = c.id
             AND s.created_date = (SELECT max(h.created_date) FROM station_history h
                                   WHERE h.created_date <= c.created_date)) AS n_stations
FROM steps c
WHERE old_name IS DISTINCT FROM new_name OR old_inhabitants IS DISTINCT FROM new_inhabitants
