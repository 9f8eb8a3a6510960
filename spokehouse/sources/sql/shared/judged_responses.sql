-- Each response once, with its verdict. DuckDB accepts NaN, Infinity and trailing commas, which JSON does not.
SELECT *, fetched_at::DATE AS run_date,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'not_an_array'
            WHEN regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN 'not_an_array'
            WHEN json_type(body) <> 'ARRAY' THEN 'not_an_array'
            WHEN json_array_length(body) = 0 THEN 'empty_array'
            ELSE 'accepted' END AS verdict
FROM (SELECT DISTINCT * FROM feed_responses)
