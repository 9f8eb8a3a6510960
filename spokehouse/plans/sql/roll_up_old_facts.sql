WITH aged AS (
    SELECT *, (SELECT max(created_date) FROM station_facts) - created_date >= 28 AS is_old FROM station_facts
)
SELECT if(is_old, 'week', 'day') AS grain, station_id, city_id,
       if(is_old, date_trunc('week', created_date)::DATE, created_date) AS period_start,
       count(*) AS n_facts, count(bicycle_available) AS n_bike_values,
       sum(bicycle_available)::BIGINT AS sum_bikes, sum(bicycle_docks_available)::BIGINT AS sum_docks
FROM aged
GROUP BY ALL
