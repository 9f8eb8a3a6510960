WITH RECURSIVE spans AS (
    SELECT id, min(created_date) AS first_day, max(created_date) AS last_day FROM station_history GROUP BY id
), located AS (
    SELECT * FROM $located_history JOIN spans USING (id)
), links AS (
    SELECT b.id, first(a.id ORDER BY a.created_date DESC, a.id) AS predecessor_id
    FROM located b JOIN located a ON a.longitude = b.longitude AND a.latitude = b.latitude
    WHERE b.created_date = b.first_day AND a.created_date = a.last_day
      AND b.created_date - a.created_date BETWEEN 1 AND 7
    GROUP BY b.id
), chains(station_id, predecessor_id, site_id, generation) AS (
    SELECT id, NULL::VARCHAR, id, 0 FROM spans ANTI JOIN links USING (id)
    UNION ALL
    SELECT l.id, l.predecessor_id, c.site_id, c.generation + 1
    FROM chains c JOIN links l ON l.predecessor_id = c.station_id
)
SELECT * FROM chains
