SELECT CASE grouping(network, city_id, created_date)
           WHEN 0 THEN 'day' WHEN 1 THEN 'city' WHEN 3 THEN 'network' ELSE 'all' END AS rollup_level,
       network, city_id, created_date, count(*) AS n_facts, count(DISTINCT station_id) AS n_stations,
       count(*) FILTER (bicycle_available = 0) AS n_empty,
       sum(bicycle_available)::BIGINT AS sum_bikes, sum(bicycle_docks_available)::BIGINT AS sum_docks
FROM (SELECT *, split_part(station_id, '-', 1) AS network FROM station_facts)
GROUP BY ROLLUP (network, city_id, created_date)
HAVING count(*) > 0
