SELECT run_date, zone_id, code AS stationcode, name, city_name AS nom_arrondissement_communes,
       city_code AS code_insee_commune, lon, lat, status AS is_installed, size AS capacity,
       docks AS numdocksavailable, bikes AS numbikesavailable, report_time AS duedate
FROM $payload_records
WHERE is_landed AND feed = 'paris'
