SELECT DISTINCT station_id, reported_at, bikes
FROM $station_records
WHERE station_id IS NOT NULL AND reported_at IS NOT NULL AND bikes IS NOT NULL
