-- The array elements of all good responses, with typed values under common names.
WITH elements AS (
    SELECT * EXCLUDE (body), unnest(json_extract(body, '$[*]')) AS element,
           unnest(range(json_array_length(body)::BIGINT)) AS element_index
    FROM $good_responses
), picked AS (
    SELECT *,
        CASE feed
            WHEN 'paris' THEN json_extract(element, ['$.stationcode', '$.name', '$.nom_arrondissement_communes',
                                                     '$.is_installed', '$.duedate', '$.code_insee_commune'])
            WHEN 'communes' THEN json_extract(element, ['$.code', '$.nom'])
            ELSE json_extract(element, ['$.number', '$.name', '$.contract_name', '$.status', '$.last_update',
                                        '$.address']) END AS texts,
        CASE feed
            WHEN 'paris' THEN json_extract(element, ['$.capacity', '$.numdocksavailable', '$.numbikesavailable',
                                                     '$.coordonnees_geo.lon', '$.coordonnees_geo.lat'])
            WHEN 'communes' THEN json_extract(element, ['$.population'])
            ELSE json_extract(element, ['$.bike_stands', '$.available_bike_stands', '$.available_bikes',
                                        '$.position.lon', '$.position.lat']) END AS numerals
    FROM elements
), typed AS (
    SELECT *, list_transform(texts, lambda v: v ->> '$') AS t,
           list_transform(numerals, lambda v: CASE
               WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    OR regexp_full_match(v ->> '$', '-?[0-9]{1,9}(\.[0-9]+)?')
               THEN (v ->> '$')::DOUBLE END) AS n
    FROM picked
)
SELECT feed, zone_id, response_id, fetched_at, run_date, is_landed, element_index,
       upper(feed) || '-' || t[1] AS station_id, t[1] AS code, t[2] AS name, t[3] AS city_name, t[4] AS status,
       t[5] AS report_time, if(feed = 'paris', t[6], NULL) AS city_code, if(feed = 'paris', NULL, t[6]) AS address,
       CASE WHEN regexp_matches(t[5], '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(t[5][:10] AS DATE) END AS report_day,
       try_cast(round(n[1]) AS INT) AS size, try_cast(round(n[2]) AS INT) AS docks,
       try_cast(round(n[3]) AS INT) AS bikes, n[4] AS lon, n[5] AS lat
FROM typed
