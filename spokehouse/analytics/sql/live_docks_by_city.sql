WITH communes AS (
    SELECT code, nom FROM commune_records
    WHERE code IS NOT NULL AND fetched_at = (SELECT max(fetched_at) FROM commune_records)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY record_id DESC) = 1
), stations AS (
    SELECT docks, bikes,
           if(feed = 'paris', city_code, (SELECT max(c.code) FROM communes c WHERE lower(c.nom) = lower(city_name)))
               AS city_id
    FROM $readings
    WHERE fetched_at = if(feed = 'paris', (SELECT max(fetched_at) FROM paris_records),
                          (SELECT max(fetched_at) FROM nantes_records))
)
SELECT city_id, nom AS name, count(*) AS n_stations, sum(docks)::BIGINT AS free_docks, sum(bikes)::BIGINT AS bikes
FROM stations JOIN communes ON code = city_id
WHERE NOT regexp_full_match(code, '0+')
GROUP BY ALL
