SELECT response_id, feed, zone_id, fetched_at, verdict,
       CASE WHEN verdict = 'accepted' THEN json_array_length(body)::INT END AS n_records
FROM $judged_responses
