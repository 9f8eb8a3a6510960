WITH centred AS (
    SELECT station_id, created_date, bicycle_available,
           median(bicycle_available::DOUBLE) OVER (PARTITION BY station_id) AS median_bikes
    FROM statement_history
    WHERE bicycle_available IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY station_id) >= 10
), spreads AS (
    SELECT *, median(abs(bicycle_available - median_bikes)) OVER (PARTITION BY station_id) AS spread FROM centred
)
SELECT *, (bicycle_available - median_bikes) / greatest(spread, 1) AS score FROM spreads WHERE abs(score) > 5
