-- The code and name of every row of the three record tables, redeliveries included.
SELECT 'paris' AS feed, record_id, fetched_at, 'stationcode' AS column_name, stationcode AS code, name
FROM paris_records
UNION ALL SELECT 'nantes', record_id, fetched_at, 'number', number, name FROM nantes_records
UNION ALL SELECT 'communes', record_id, fetched_at, 'code', code, nom FROM commune_records
