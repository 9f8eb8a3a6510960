WITH points AS (
    SELECT station_id, (created_date - DATE '1970-01-01')::HUGEINT AS x, bicycle_available::HUGEINT AS y
    FROM statement_history
    WHERE bicycle_available IS NOT NULL
), moments AS (
    SELECT station_id, count(*) AS n_days, (count(*) * sum(x * x) - sum(x) * sum(x))::DOUBLE AS xx,
           (count(*) * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy,
           (count(*) * sum(y * y) - sum(y) * sum(y))::DOUBLE AS yy
    FROM points
    GROUP BY station_id
    HAVING count(*) >= 7
)
SELECT station_id, n_days, if(abs(slope) < 1e-12, 0, slope) AS bikes_per_day, if(fit < 1e-12, 0, fit) AS r_squared
FROM (SELECT *, xy / xx AS slope, xy * xy / (xx * nullif(yy, 0)) AS fit FROM moments)
