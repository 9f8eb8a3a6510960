WITH banded AS (
    SELECT feed, created_date AS poll_date,
           CASE WHEN reported_at IS NULL THEN 'unreadable'
                WHEN reported_at > fetched_at THEN 'future'
                WHEN reported_at >= fetched_at - INTERVAL 15 MINUTE THEN 'within_15_minutes'
                WHEN reported_at >= fetched_at - INTERVAL 3 HOUR THEN 'within_3_hours'
                WHEN reported_at >= fetched_at - INTERVAL 24 HOUR THEN 'within_a_day'
                ELSE 'older' END AS age_band,
           count(*) AS n_records
    FROM $station_records
    GROUP BY ALL
)
SELECT *, n_records / sum(n_records) OVER (PARTITION BY feed, poll_date) AS share FROM banded
