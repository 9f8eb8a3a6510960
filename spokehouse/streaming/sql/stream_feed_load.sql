WITH fresh AS (
    SELECT station_id, docks AS bicycle_docks_available, bikes AS bicycle_available,
           report_day AS last_statement_date, run_date AS created_date
    FROM $payload_records
    WHERE feed IN ('paris', 'nantes') AND code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, run_date ORDER BY fetched_at DESC, response_id DESC, element_index DESC) = 1
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM statement_history ANTI JOIN fresh USING (station_id, created_date)
