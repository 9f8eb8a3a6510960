WITH fresh AS (
    SELECT station_id AS id, code, name, address, longitude, latitude, status, capacity AS capacitty,
           fetched_at AS updated_at
    FROM $readings
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC) = 1
)
SELECT * FROM fresh
UNION ALL
SELECT *, NULL FROM station_dim ANTI JOIN fresh USING (id)
