WITH weeks AS (
    SELECT city_id, date_trunc('week', created_date)::DATE AS week_start, count(*) AS n_facts,
           avg(bicycle_available) AS avg_bikes
    FROM station_facts
    WHERE bicycle_available IS NOT NULL
    GROUP BY ALL
)
SELECT w.city_id, w.week_start, c.name, w.n_facts, w.avg_bikes, p.avg_bikes AS previous_avg,
       w.avg_bikes / nullif(p.avg_bikes, 0) AS ratio
FROM weeks w
LEFT JOIN weeks p ON p.city_id = w.city_id AND p.week_start = w.week_start - 7
LEFT JOIN city_dim c ON c.id = w.city_id
