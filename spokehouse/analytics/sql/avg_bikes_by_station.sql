SELECT station_id, sum(bicycle_available) / count(bicycle_available) AS avg_dock_available
FROM station_facts
GROUP BY ALL
