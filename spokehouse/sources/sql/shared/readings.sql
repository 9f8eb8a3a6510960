-- The last record of each station in each poll.
SELECT * FROM $station_records
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, fetched_at ORDER BY record_id DESC) = 1
