-- All six tables after the daily job has run for every landed day, stacked under table_name.
WITH landed AS MATERIALIZED (
    SELECT * FROM $payload_records WHERE is_landed AND feed IN ('communes', 'paris', 'nantes')
), sound AS (
    SELECT run_date, feed FROM landed GROUP BY ALL HAVING count(code) = count(*)
), runs AS (
    SELECT run_date FROM sound GROUP BY ALL HAVING count(*) = 3
), winners AS (
    SELECT * FROM landed SEMI JOIN sound USING (run_date, feed)
    WHERE feed = 'communes' OR run_date IN (FROM runs)
    QUALIFY row_number() OVER (PARTITION BY run_date, feed, code ORDER BY response_id DESC, element_index DESC) = 1
), city_rows AS (
    SELECT code AS id, name, size AS nb_inhabitants, run_date AS created_date, true AS is_new
    FROM winners WHERE feed = 'communes'
    UNION ALL SELECT *, false FROM city_history
), cities_at AS (
    SELECT * FROM runs JOIN city_rows ON NOT is_new OR created_date <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, id, created_date ORDER BY is_new DESC) = 1
), names_at AS (
    SELECT run_date, lower(name) AS name_key, first(id ORDER BY created_date DESC, id DESC) AS id
    FROM cities_at GROUP BY run_date, name_key
), station_rows AS (
    SELECT w.station_id AS id, w.code, w.name, w.city_name, if(w.feed = 'paris', w.city_code, n.id) AS city_code,
           w.address, w.lon::FLOAT AS longitude, w.lat::FLOAT AS latitude, w.status, w.run_date AS created_date,
           w.size AS capacitty, true AS is_new
    FROM winners w LEFT JOIN names_at n ON n.run_date = w.run_date AND n.name_key = lower(w.city_name)
    WHERE w.feed <> 'communes'
    UNION ALL SELECT *, false FROM station_history
), statement_rows AS (
    SELECT station_id, docks AS bicycle_docks_available, bikes AS bicycle_available,
           report_day AS last_statement_date, run_date AS created_date, true AS is_new
    FROM winners WHERE feed <> 'communes'
    UNION ALL SELECT *, false FROM statement_history
), city_snapshots AS (
    SELECT * FROM cities_at QUALIFY created_date = max(created_date) OVER (PARTITION BY run_date)
), station_snapshots AS (
    SELECT * FROM runs JOIN station_rows ON created_date = run_date OR (NOT is_new AND created_date > run_date)
    QUALIFY created_date = max(created_date) OVER (PARTITION BY run_date)
        AND row_number() OVER (PARTITION BY run_date, id, created_date ORDER BY is_new DESC) = 1
), statement_snapshots AS (
    SELECT * FROM runs JOIN statement_rows ON created_date = run_date OR (NOT is_new AND created_date > run_date)
    QUALIFY created_date = max(created_date) OVER (PARTITION BY run_date)
        AND row_number() OVER (PARTITION BY run_date, station_id, created_date ORDER BY is_new DESC) = 1
), candidates AS (
    SELECT 'city_history' AS table_name, *, is_new::INT AS recency FROM city_rows
    UNION ALL BY NAME SELECT 'station_history' AS table_name, *, is_new::INT AS recency FROM station_rows
    UNION ALL BY NAME SELECT 'statement_history' AS table_name, *, is_new::INT AS recency FROM statement_rows
    UNION ALL BY NAME SELECT 'city_dim' AS table_name, * FROM city_dim
    UNION ALL BY NAME
    SELECT 'city_dim' AS table_name, id, name, nb_inhabitants, epoch(run_date) AS recency FROM city_snapshots
    UNION ALL BY NAME SELECT 'station_dim' AS table_name, * FROM station_dim
    UNION ALL BY NAME
    SELECT 'station_dim' AS table_name, id, name, capacitty, epoch(run_date) AS recency FROM station_snapshots
    UNION ALL BY NAME SELECT 'station_facts' AS table_name, * FROM station_facts
    UNION ALL BY NAME
    SELECT 'station_facts' AS table_name, r.station_id, c.id AS city_id, r.bicycle_docks_available,
           r.bicycle_available, r.last_statement_date, r.run_date AS created_date, 1 AS recency
    FROM statement_snapshots r
    JOIN station_snapshots s ON s.run_date = r.run_date AND s.id = r.station_id
    JOIN city_snapshots c ON c.run_date = r.run_date AND c.id = s.city_code AND NOT regexp_full_match(c.id, '0+')
)
SELECT * FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY table_name, id, station_id, city_id, created_date ORDER BY recency DESC NULLS LAST) = 1
