WITH fresh AS (
    SELECT station_id, city_id, bicycle_docks_available, bicycle_available,
           last_statement_date::TIMESTAMP AS last_statement_date, created_date
    FROM $statement_outcomes
    WHERE outcome = 'loaded'
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM station_facts ANTI JOIN fresh USING (station_id, city_id, created_date)
