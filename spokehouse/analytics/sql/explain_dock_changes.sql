WITH steps AS (
    SELECT created_date, lag(created_date) OVER (ORDER BY created_date) AS previous_date
    FROM (SELECT DISTINCT created_date FROM station_facts)
    QUALIFY previous_date IS NOT NULL
), places AS (
    SELECT DISTINCT f.station_id, f.city_id, s.created_date, s.previous_date
    FROM steps s JOIN station_facts f ON f.created_date IN (s.created_date, s.previous_date)
), present AS (
    SELECT DISTINCT station_id, created_date FROM station_facts
), changes AS (
    SELECT p.*, coalesce(e.bicycle_docks_available, 0)::BIGINT AS earlier,
           coalesce(l.bicycle_docks_available, 0)::BIGINT AS later,
           CASE WHEN e.station_id IS NOT NULL AND l.station_id IS NOT NULL
                THEN if(e.bicycle_docks_available IS NULL OR l.bicycle_docks_available IS NULL, 'nulls', 'usage')
                WHEN o.station_id IS NOT NULL THEN 'city'
                WHEN l.station_id IS NOT NULL THEN 'added' ELSE 'removed' END AS cause
    FROM places p
    LEFT JOIN station_facts e ON (e.station_id, e.city_id, e.created_date) = (p.station_id, p.city_id, p.previous_date)
    LEFT JOIN station_facts l ON (l.station_id, l.city_id, l.created_date) = (p.station_id, p.city_id, p.created_date)
    LEFT JOIN present o
        ON o.station_id = p.station_id AND o.created_date = if(l.station_id IS NULL, p.created_date, p.previous_date)
)
SELECT city_id, created_date, previous_date, sum(earlier)::BIGINT AS previous_docks, sum(later)::BIGINT AS docks,
       sum(if(cause = 'usage', later - earlier, 0))::BIGINT AS by_usage,
       sum(if(cause = 'nulls', later - earlier, 0))::BIGINT AS by_null_counts,
       sum(if(cause = 'city', later - earlier, 0))::BIGINT AS by_city_change,
       sum(if(cause = 'added', later - earlier, 0))::BIGINT AS by_added,
       sum(if(cause = 'removed', later - earlier, 0))::BIGINT AS by_removed
FROM changes
GROUP BY ALL
