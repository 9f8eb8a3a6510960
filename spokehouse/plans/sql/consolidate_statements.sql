WITH fresh AS (
    SELECT station_id, docks AS bicycle_docks_available, bikes AS bicycle_available,
           report_day AS last_statement_date, created_date
    FROM $station_records
    WHERE poll_is_complete
    QUALIFY row_number() OVER (PARTITION BY station_id, created_date ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM statement_history ANTI JOIN fresh USING (station_id, created_date)
