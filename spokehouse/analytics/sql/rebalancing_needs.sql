WITH stocks AS (
    SELECT r.station_id, s.city_code, r.bicycle_available AS bikes, s.capacitty,
           sum(r.bicycle_available) OVER city AS city_bikes, sum(s.capacitty) OVER city AS city_docks
    FROM $newest_stations s JOIN $newest_statements r ON r.station_id = s.id
    WHERE s.capacitty > 0 AND r.bicycle_available >= 0 AND NOT regexp_full_match(s.city_code, '0+')
    WINDOW city AS (PARTITION BY s.city_code)
), quotas AS (
    SELECT *, city_bikes * capacitty // city_docks AS whole, city_bikes * capacitty % city_docks AS remainder FROM stocks
)
SELECT station_id, city_code, bikes,
       (whole + (row_number() OVER (PARTITION BY city_code ORDER BY remainder DESC, station_id)
                 <= city_bikes - sum(whole) OVER (PARTITION BY city_code))::INT)::BIGINT AS target_bikes,
       target_bikes - bikes AS to_add
FROM quotas
