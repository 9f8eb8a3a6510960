SELECT c.id AS city_id, c.name, c.nb_inhabitants, count(s.id) AS n_stations,
       coalesce(sum(s.capacitty), 0)::BIGINT AS total_capacity,
       CASE WHEN c.nb_inhabitants > 0 THEN 1000 * total_capacity / c.nb_inhabitants END AS capacity_per_1000
FROM $listed_cities c
LEFT JOIN $newest_stations s ON s.city_code = c.id
GROUP BY c.id, c.name, c.nb_inhabitants
