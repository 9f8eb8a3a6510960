SELECT run_date, zone_id, code, name AS nom, size AS population
FROM $payload_records
WHERE is_landed AND feed = 'communes'
