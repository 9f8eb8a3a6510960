WITH ordered AS (
    SELECT *, count(*) FILTER (verdict = 'accepted') OVER zone_order AS good_so_far,
           lead(fetched_at) OVER zone_order AS next_at
    FROM $judged_responses
    WINDOW zone_order AS (PARTITION BY feed, zone_id ORDER BY fetched_at, response_id)
)
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id, feed, zone_id,
       min(fetched_at) AS started_at, count(*) AS n_failures,
       last(next_at ORDER BY fetched_at, response_id) AS recovered_at
FROM ordered
WHERE verdict <> 'accepted'
GROUP BY feed, zone_id, good_so_far
