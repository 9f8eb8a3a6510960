WITH batches AS (
    SELECT city_id, created_date, count(*) AS n_facts,
           count(*) FILTER (station_id NOT IN (SELECT id FROM station_dim)
                            OR city_id NOT IN (SELECT id FROM city_dim)) AS orphans_before,
           count(*) FILTER (station_id NOT IN (SELECT id FROM station_dim UNION SELECT id FROM $newest_stations)
                            OR city_id NOT IN (SELECT id FROM $refreshed_city_dim)) AS orphans_after
    FROM station_facts
    GROUP BY city_id, created_date
)
SELECT *, CASE WHEN orphans_before = 0 THEN 'loaded' WHEN orphans_after = 0 THEN 'retried' ELSE 'held' END AS outcome,
       if(orphans_after = 0, n_facts, 0) AS n_stored, if(orphans_after = 0, 0, n_facts) AS n_held
FROM batches
