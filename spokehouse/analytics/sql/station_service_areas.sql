WITH RECURSIVE stations AS (
    SELECT id, capacitty FROM $located_history WHERE is_current
), links AS MATERIALIZED (
    SELECT id, other_id FROM $station_distances WHERE distance_m <= 300
), reached(id, origin) AS (
    SELECT id, id FROM stations
    UNION
    SELECT l.other_id, r.origin FROM reached r JOIN links l ON l.id = r.id WHERE r.origin < l.other_id
)
SELECT id AS station_id, area_id, count(*) OVER (PARTITION BY area_id) AS area_stations,
       coalesce(sum(capacitty) OVER (PARTITION BY area_id), 0)::BIGINT AS area_capacity
FROM (SELECT id, min(origin) AS area_id FROM reached GROUP BY id) JOIN stations USING (id)
