WITH judged AS (
    SELECT station_id, city_code, fetched_at::DATE AS service_date, (bikes > 0 AND docks > 0)::INT AS served
    FROM $located_readings
    WHERE bikes >= 0 AND docks >= 0 AND city_code IS NOT NULL
), compared AS (
    SELECT *, sum(served) OVER w * 10 < count(*) OVER w * 9 AS falls_short
    FROM judged
    WINDOW w AS (PARTITION BY station_id, city_code, service_date)
)
SELECT city_code, service_date, count(DISTINCT station_id) AS n_stations, count(*) AS n_readings,
       avg(served) AS service_level, count(DISTINCT station_id) FILTER (falls_short) AS stations_below_target
FROM compared
GROUP BY ALL
