-- The readings with the code of their city, looked up by name where the feed has none. Placeholders become null.
SELECT * REPLACE (if(regexp_full_match(city_code, '0+'), NULL, city_code) AS city_code)
FROM (
    SELECT r.* REPLACE (if(feed = 'paris', r.city_code, i.city_code) AS city_code)
    FROM $readings r
    LEFT JOIN $name_index i ON i.name_key = lower(r.city_name)
)
