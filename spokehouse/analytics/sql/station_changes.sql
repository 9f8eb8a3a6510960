WITH steps AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS previous_date
    FROM (SELECT DISTINCT created_date AS day FROM station_history)
    QUALIFY previous_date IS NOT NULL
), later AS (
    SELECT * FROM station_history JOIN steps ON created_date = day
), earlier AS (
    SELECT * FROM station_history JOIN steps ON created_date = previous_date
), compared AS (
    SELECT id, day AS created_date, previous_date,
           CASE WHEN a.id IS NULL THEN 'appeared' WHEN b.id IS NULL THEN 'vanished' ELSE 'changed' END AS change_kind,
           concat_ws(',', if(a.address IS DISTINCT FROM b.address, 'address', NULL),
                     if(a.capacitty IS DISTINCT FROM b.capacitty, 'capacitty', NULL),
                     if(a.city_code IS DISTINCT FROM b.city_code, 'city_code', NULL),
                     if(a.city_name IS DISTINCT FROM b.city_name, 'city_name', NULL),
                     if(a.latitude IS DISTINCT FROM b.latitude, 'latitude', NULL),
                     if(a.longitude IS DISTINCT FROM b.longitude, 'longitude', NULL),
                     if(a.name IS DISTINCT FROM b.name, 'name', NULL),
                     if(a.status IS DISTINCT FROM b.status, 'status', NULL)) AS differences
    FROM earlier a FULL JOIN later b USING (id, day, previous_date)
)
SELECT * EXCLUDE (differences), if(change_kind = 'changed', differences, NULL) AS changed_columns
FROM compared
WHERE change_kind <> 'changed' OR differences <> ''
