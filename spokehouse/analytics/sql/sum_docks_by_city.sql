SELECT city_id, sum(bicycle_docks_available)::BIGINT AS sum_bicycle_docks_available
FROM (SELECT * FROM station_facts QUALIFY created_date = max(created_date) OVER ())
GROUP BY ALL
