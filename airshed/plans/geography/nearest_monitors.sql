-- The three nearest monitors within 50 km of each low-cost location.
-- uses: location_distances
SELECT a AS location_id,
    (row_number() OVER (PARTITION BY a ORDER BY round(distance_m, 3), b))::INT AS rank,
    b AS monitor_id, distance_m
FROM location_distances
WHERE NOT a_is_monitor AND b_is_monitor AND distance_m <= 50000
QUALIFY rank <= 3
