SELECT run_date, zone_id, code AS number, name, city_name AS contract_name, address, lon, lat, status,
       size AS bike_stands, docks AS available_bike_stands, bikes AS available_bikes, report_time AS last_update
FROM $payload_records
WHERE is_landed AND feed = 'nantes'
