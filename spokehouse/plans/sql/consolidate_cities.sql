WITH fresh AS (
    SELECT code AS id, nom AS name, population AS nb_inhabitants, fetched_at::DATE AS created_date
    FROM commune_records
    WHERE fetched_at NOT IN (SELECT fetched_at FROM commune_records WHERE code IS NULL)
    QUALIFY row_number() OVER (PARTITION BY code, fetched_at::DATE ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM city_history ANTI JOIN fresh USING (id, created_date)
