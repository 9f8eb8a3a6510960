-- The accepted responses. The last of each day, feed and zone is the one that is landed.
SELECT *, row_number() OVER (
           PARTITION BY run_date, feed, zone_id ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_landed
FROM $judged_responses
WHERE verdict = 'accepted'
