-- Each polled record of both networks once, under common names.
WITH records AS (
    SELECT 'paris' AS feed, record_id, fetched_at, 'PARIS-' || stationcode AS station_id, stationcode AS code, name,
           nom_arrondissement_communes AS city_name, code_insee_commune AS city_code, NULL::VARCHAR AS address,
           coordonnees_geo.lon::FLOAT AS longitude, coordonnees_geo.lat::FLOAT AS latitude, is_installed AS status,
           capacity, numdocksavailable AS docks, numbikesavailable AS bikes, duedate AS report_time
    FROM paris_records
    UNION
    SELECT 'nantes', record_id, fetched_at, 'NANTES-' || number, number, name, contract_name, NULL, address,
           "position".lon::FLOAT, "position".lat::FLOAT, status, bike_stands,
           CASE WHEN regexp_full_match(available_bike_stands, '-?[0-9]{1,9}(\.[0-9]+)?')
                THEN round(available_bike_stands::DECIMAL(38, 28))::INT END,
           available_bikes, last_update
    FROM nantes_records
)
SELECT *, fetched_at::DATE AS created_date,
       CASE WHEN regexp_matches(report_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(report_time[:10] AS DATE) END AS report_day,
       CASE WHEN regexp_full_match(report_time,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
            THEN try_cast(report_time[:19] AS TIMESTAMP) - to_minutes(coalesce(
                if(report_time[20] = '-', -1, 1)
                * (try_cast(report_time[21:22] AS INT) * 60 + try_cast(report_time[24:25] AS INT)), 0))
       END AS reported_at,
       bool_and(code IS NOT NULL) OVER (PARTITION BY feed, fetched_at) AS poll_is_complete
FROM records
