SELECT station_id AS id, run_date AS created_date, name, i.city_code, size AS capacitty,
       docks AS bicycle_docks_available, bikes AS bicycle_available
FROM $payload_records r
LEFT JOIN $name_index i ON i.name_key = lower(r.city_name)
WHERE is_landed AND feed NOT IN ('paris', 'communes') AND code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, run_date ORDER BY response_id DESC, element_index DESC) = 1
