WITH listed AS MATERIALIZED $listed_cities, clues AS (
    SELECT s.id AS station_id, s.city_code,
           (SELECT id FROM listed WHERE length(s.city_code) < 5 AND id = lpad(s.city_code, 5, '0')) AS padded,
           (SELECT last(h.city_code ORDER BY h.created_date)
            FROM station_history h JOIN listed c ON c.id = h.city_code WHERE h.id = s.id) AS earlier,
           (SELECT if(count(*) = 1, min(c.id), NULL) FROM listed c WHERE lower(c.name) = lower(s.city_name)) AS named
    FROM $newest_stations s
    ANTI JOIN listed ON listed.id = s.city_code
)
SELECT station_id, city_code, coalesce(padded, earlier, named) AS proposed_code,
       CASE WHEN padded IS NOT NULL THEN 'padded_code'
            WHEN earlier IS NOT NULL THEN 'earlier_snapshot'
            WHEN named IS NOT NULL THEN 'city_name' END AS evidence
FROM clues
