WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY feed, fetched_at, code) AS holders
    FROM (SELECT DISTINCT * FROM $record_codes)
), polls AS (
    SELECT feed, fetched_at, count(*) AS n_records, count(*) - count(code) AS n_null_codes,
           count(DISTINCT code) FILTER (holders > 1) AS n_repeated_codes
    FROM records
    GROUP BY ALL
)
SELECT *, n_null_codes + n_repeated_codes = 0 AS accepted, if(accepted, n_records, 0) AS n_written FROM polls
