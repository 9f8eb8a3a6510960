-- The fact table after a run on the day of the newest station snapshot.
WITH fresh AS (
    SELECT r.station_id, c.id AS city_id, r.bicycle_docks_available, r.bicycle_available,
           r.last_statement_date::TIMESTAMP AS last_statement_date, s.created_date
    FROM $newest_statements r
    JOIN $newest_stations s ON s.id = r.station_id
    JOIN $listed_cities c ON c.id = s.city_code
)
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM station_facts ANTI JOIN fresh USING (station_id, city_id, created_date)
