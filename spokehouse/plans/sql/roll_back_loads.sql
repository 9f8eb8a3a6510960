WITH dated AS (
    SELECT *, coalesce(created_date > (SELECT max(created_date) - 7 FROM station_history), false) AS is_undone
    FROM (
        SELECT 'city_history' AS table_name, id, created_date, name, nb_inhabitants AS measure, NULL AS city_id
        FROM city_history
        UNION ALL SELECT 'station_history', id, created_date, name, capacitty, NULL FROM station_history
        UNION ALL SELECT 'statement_history', station_id, created_date, NULL, bicycle_available, NULL
        FROM statement_history
        UNION ALL SELECT 'station_facts', station_id, created_date, NULL, bicycle_available, city_id
        FROM $backfilled_facts
    )
), referred AS (
    SELECT 'station_dim' AS dimension, id FROM dated WHERE table_name = 'station_facts' AND NOT is_undone
    UNION SELECT 'city_dim', city_id FROM dated WHERE table_name = 'station_facts' AND NOT is_undone
), listed AS (
    -- The newest remaining row of each id or, failing that, the one that the dimension was caught up with.
    SELECT replace(table_name, 'history', 'dim') AS dimension, id, name, measure, is_undone
    FROM dated
    WHERE table_name IN ('city_history', 'station_history')
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY is_undone, created_date DESC) = 1
), members AS (
    SELECT dimension, id, name, measure FROM listed WHERE NOT is_undone
    UNION ALL SELECT dimension, id, name, measure FROM listed SEMI JOIN referred USING (dimension, id) WHERE is_undone
    UNION ALL SELECT * FROM (
        SELECT 'city_dim' AS dimension, id, name, nb_inhabitants FROM city_dim
        UNION ALL SELECT 'station_dim', id, name, capacitty FROM station_dim
    ) ANTI JOIN listed USING (dimension, id)
)
SELECT table_name, id AS entity_id, count(*) AS n_rows, max(created_date) AS last_date, NULL AS name,
       sum(measure)::BIGINT AS total
FROM dated
WHERE NOT is_undone
GROUP BY table_name, id
UNION ALL
SELECT dimension, id, 1, NULL, name, measure FROM members
