SELECT id AS station_id, row_number() OVER (PARTITION BY id ORDER BY distance_m, other_id)::INT AS place,
       other_id AS neighbour_id, distance_m
FROM $station_distances
WHERE distance_m <= 1000
QUALIFY place <= 3
