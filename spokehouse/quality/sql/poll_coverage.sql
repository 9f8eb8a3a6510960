WITH sightings AS MATERIALIZED (
    SELECT upper(feed) AS network, station_id, fetched_at FROM $readings
), polls AS (
    SELECT network, fetched_at, count(*) AS n_listed FROM sightings GROUP BY ALL
), lives AS (
    SELECT network, station_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at FROM sightings GROUP BY ALL
)
SELECT p.network, fetched_at, n_listed, count(*) FILTER (first_at = fetched_at) AS n_first_seen,
       count(*) FILTER (last_at = fetched_at) AS n_last_seen, count(*) AS n_expected, n_listed / count(*) AS coverage
FROM polls p
JOIN lives l ON l.network = p.network AND fetched_at BETWEEN first_at AND last_at
GROUP BY p.network, fetched_at, n_listed
