WITH voters AS (
    SELECT id, other_city_code AS code
    FROM $station_distances
    WHERE distance_m <= 2000 AND other_city_code IN (SELECT id FROM $listed_cities)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_m, other_id) <= 5
), winners AS (
    SELECT id, first(code ORDER BY n DESC, code) AS code, max(n) AS n_votes, sum(n) AS n_voters
    FROM (SELECT id, code, count(*) AS n FROM voters GROUP BY ALL)
    GROUP BY id
)
SELECT s.id AS station_id, w.code AS inferred_code, coalesce(w.n_votes, 0)::INT AS n_votes,
       coalesce(w.n_voters, 0)::INT AS n_voters
FROM $located_history s
LEFT JOIN winners w ON w.id = s.id
WHERE s.is_current AND NOT EXISTS (SELECT 1 FROM $listed_cities c WHERE c.id = s.city_code)
