SELECT record_id, station_id, docks AS bicycle_docks_available, bikes AS bicycle_available,
       report_day AS last_statement_date, created_date
FROM $station_records
WHERE feed = 'nantes'
