WITH days AS (
    SELECT DISTINCT created_date FROM station_history
), lives AS (
    SELECT id, min(created_date) AS first_seen, max(created_date) AS last_seen, count(*) AS days_listed,
           count(*) FILTER (upper(trim(status, ' ')) IN ('NON', 'CLOSED')) AS days_closed
    FROM station_history
    GROUP BY id
)
SELECT id, first_seen, last_seen, days_listed,
       (SELECT count(*) FROM days WHERE created_date BETWEEN first_seen AND last_seen) - days_listed AS days_missed,
       days_closed, last_seen = (SELECT max(created_date) FROM days) AS is_current
FROM lives
