WITH days AS (
    SELECT created_date FROM statement_history
    INTERSECT SELECT created_date FROM station_history
    INTERSECT SELECT created_date FROM city_history
    INTERSECT SELECT created_date FROM station_facts
), expected AS (
    SELECT r.*, c.id AS city_id
    FROM statement_history r
    JOIN station_history s ON s.id = r.station_id AND s.created_date = r.created_date
    JOIN city_history c ON c.id = s.city_code AND c.created_date = r.created_date
    WHERE NOT regexp_full_match(c.id, '0+')
), compared AS (
    SELECT station_id, city_id, created_date,
           CASE WHEN f.station_id IS NULL THEN 'missing'
                WHEN e.station_id IS NULL THEN 'extra'
                WHEN f.bicycle_available IS DISTINCT FROM e.bicycle_available
                     OR f.bicycle_docks_available IS DISTINCT FROM e.bicycle_docks_available THEN 'changed'
           END AS difference,
           f.bicycle_available AS stored_bikes, f.bicycle_docks_available AS stored_docks,
           e.bicycle_available AS expected_bikes, e.bicycle_docks_available AS expected_docks
    FROM station_facts f FULL JOIN expected e USING (station_id, city_id, created_date)
)
SELECT * FROM compared WHERE difference IS NOT NULL AND created_date IN (FROM days)
