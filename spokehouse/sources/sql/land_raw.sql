SELECT run_date, feed, zone_id, response_id, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM $good_responses
WHERE is_landed
