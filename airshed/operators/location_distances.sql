-- The haversine distance between every two locations, by brute force.
-- uses: placed_locations
SELECT a.location_id AS a, b.location_id AS b, a.is_monitor AS a_is_monitor,
    b.is_monitor AS b_is_monitor,
    (a.lat = 0 AND a.lon = 0) OR (b.lat = 0 AND b.lon = 0) AS at_placeholder,
    2 * 6371008.8 * asin(sqrt(least(1, sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2)))
        AS distance_m
FROM placed_locations a, placed_locations b
