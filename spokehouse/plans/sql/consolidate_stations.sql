WITH fresh AS (
    SELECT station_id AS id, code, name, city_name, if(feed = 'paris', r.city_code, i.city_code) AS city_code,
           address, longitude, latitude, status, created_date, capacity AS capacitty
    FROM $station_records r
    LEFT JOIN $name_index i ON i.name_key = lower(r.city_name)
    WHERE poll_is_complete
    QUALIFY row_number() OVER (PARTITION BY station_id, created_date ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM station_history ANTI JOIN fresh USING (id, created_date)
