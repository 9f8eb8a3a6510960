WITH elements AS (
    SELECT feed, run_date, unnest(json_extract(body, '$[*]')) AS element FROM $good_responses
), fields AS (
    SELECT feed, run_date, unnest(json_keys(element)) AS field_name, unnest(json_type(element, '$.*')) AS kind
    FROM elements
    WHERE json_type(element) = 'OBJECT'
), counted AS (
    SELECT feed, run_date, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS n_records
    FROM fields
    GROUP BY ALL
)
SELECT *, min(run_date) OVER (PARTITION BY feed, field_name, json_type) AS first_seen FROM counted
