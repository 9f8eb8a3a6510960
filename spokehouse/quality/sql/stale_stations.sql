SELECT station_id, last_statement_date, min(created_date) AS first_stale, max(created_date) AS last_stale,
       count(*) AS n_statements, max(created_date - last_statement_date)::INT AS max_age_days,
       count(DISTINCT bicycle_available) AS n_bike_values
FROM statement_history
WHERE created_date - last_statement_date >= 2
GROUP BY ALL
