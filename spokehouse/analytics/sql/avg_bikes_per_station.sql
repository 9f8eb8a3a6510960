SELECT s.name, s.code, s.address, avg(f.bicycle_available) AS avg_dock_available
FROM station_facts f JOIN station_dim s ON s.id = f.station_id
GROUP BY s.id, s.name, s.code, s.address
