SELECT feed, fetched_at, code, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
       max(record_id) AS last_record_id
FROM $record_codes
WHERE code IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
