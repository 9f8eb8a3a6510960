WITH days AS (
    SELECT station_id, fetched_at::DATE AS day, max(bikes) AS most_bikes, max(bikes) - min(bikes) AS swing,
           bool_or(bikes = 0) AS ran_empty, coalesce(bool_or(docks = 0), false) AS ran_full,
           last(capacity ORDER BY fetched_at) AS capacity
    FROM $readings
    WHERE capacity > 0 AND bikes BETWEEN 0 AND capacity
    GROUP BY station_id, day
), stations AS (
    SELECT station_id, last(capacity ORDER BY day) AS capacity, count(*) AS n_days,
           count(*) FILTER (ran_empty OR ran_full) AS days_empty_or_full,
           count(*) FILTER (ran_empty AND ran_full) AS days_empty_and_full,
           max(most_bikes) AS most_bikes, avg(swing) AS avg_daily_swing
    FROM days
    GROUP BY station_id
)
SELECT *, CASE WHEN days_empty_and_full / n_days >= 0.25 THEN 'enlarge'
               WHEN days_empty_or_full / n_days >= 0.5 THEN 'rebalance'
               WHEN most_bikes / capacity <= 0.5 THEN 'shrink'
               ELSE 'keep' END AS advice
FROM stations
