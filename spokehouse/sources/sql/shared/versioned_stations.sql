-- Every stretch of a station's history with unchanged attributes.
WITH flagged AS (
    SELECT *, lag(attributes) OVER (PARTITION BY id ORDER BY created_date) IS DISTINCT FROM attributes AS opens
    FROM (SELECT *, (name, city_code, address, longitude, latitude, status, capacitty) AS attributes
          FROM station_history)
), versions AS (
    SELECT id, version_number, min(created_date) AS valid_from, count(*) AS n_snapshots,
           name, city_code, address, longitude, latitude, status, capacitty, max(created_date) AS last_seen
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY created_date)::INT AS version_number FROM flagged)
    GROUP BY ALL
)
SELECT id, version_number, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version_number) AS valid_to,
       * EXCLUDE (id, version_number, valid_from)
FROM versions
