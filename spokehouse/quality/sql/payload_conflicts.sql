SELECT feed, run_date, code, count(*) AS n_records,
       count(DISTINCT (name, city_name, status, report_time, city_code, address, size, docks, bikes, lon, lat))
           AS n_variants,
       max(response_id) AS response_id, last(element_index ORDER BY response_id, element_index)::INT AS element_index
FROM $payload_records
WHERE is_landed AND feed IN ('communes', 'paris', 'nantes') AND code IS NOT NULL
GROUP BY feed, run_date, code
HAVING n_variants > 1
