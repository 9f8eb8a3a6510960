-- The city code that each lower-cased name resolves to.
SELECT lower(name) AS name_key, first(id ORDER BY created_date DESC, id DESC) AS city_code,
       max(created_date) AS last_seen, count(DISTINCT id) AS n_codes
FROM city_history
WHERE name IS NOT NULL
GROUP BY name_key
