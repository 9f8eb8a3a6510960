WITH stacked AS (
    SELECT 'city_history' AS table_name, ['id', 'created_date'] AS key, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM city_history) ON COLUMNS(*))
    UNION ALL SELECT 'station_history', ['id', 'created_date'], *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM station_history) ON COLUMNS(*))
    UNION ALL SELECT 'statement_history', ['station_id', 'created_date'], *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM statement_history) ON COLUMNS(*))
    UNION ALL SELECT 'city_dim', ['id'], *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM city_dim) ON COLUMNS(*))
    UNION ALL SELECT 'station_dim', ['id'], *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM station_dim) ON COLUMNS(*))
    UNION ALL SELECT 'station_facts', ['station_id', 'city_id', 'created_date'], *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM station_facts) ON COLUMNS(*))
)
SELECT table_name, name AS column_name,
       CASE WHEN name = 'last_statement_date' AND table_name = 'station_facts' THEN 'timestamp_ntz'
            WHEN name IN ('last_statement_date', 'created_date') THEN 'date'
            WHEN name IN ('longitude', 'latitude') THEN 'float'
            WHEN name IN ('nb_inhabitants', 'capacitty', 'bicycle_docks_available', 'bicycle_available') THEN 'int'
            ELSE 'string' END AS data_type,
       list_contains(key, name) AS in_key, value AS n_filled
FROM stacked
