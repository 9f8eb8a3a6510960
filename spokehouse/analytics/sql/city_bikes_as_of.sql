WITH candidates AS (
    SELECT *, date_trunc('hour', fetched_at) + to_hours(unnest([0, 1, 2, 3])) AS as_of
    FROM paris_records
    WHERE stationcode IS NOT NULL
), states AS (
    SELECT * FROM candidates
    WHERE fetched_at <= as_of AND fetched_at > as_of - INTERVAL 3 HOUR
    QUALIFY row_number() OVER (PARTITION BY stationcode, as_of ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT code_insee_commune AS city_code, as_of, count(*) AS n_stations, sum(numbikesavailable)::BIGINT AS bikes,
       sum(numdocksavailable)::BIGINT AS free_docks
FROM states
WHERE code_insee_commune IS NOT NULL
GROUP BY ALL
