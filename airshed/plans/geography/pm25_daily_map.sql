-- Inverse-distance means at grid points; each location tries whole circles of latitude.
-- uses: pm25_readings, placed_locations
WITH days AS (
    SELECT location_id, event_ts::DATE AS day, avg(value) AS mean FROM pm25_readings GROUP BY ALL
), points AS (
    SELECT location_id, lat, lon, (round(lat * 20) + step)::INT AS lat_index,
        line::INT AS lon_index, lat_index / 20 AS grid_lat, lon_index / 20 AS grid_lon
    FROM placed_locations, range(-2, 3) AS steps (step), range(-3600, 3600) AS lines (line)
    WHERE location_id IN (SELECT location_id FROM days)
), near AS (
    SELECT *,
        2 * 6371008.8 * asin(sqrt(least(1, abs(sin(radians(lat - grid_lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(grid_lat)) * sin(radians(lon - grid_lon) / 2) ^ 2))))
            AS distance_m,
        1 / greatest(distance_m, 100) ^ 2 AS weight
    FROM points
    WHERE abs(lat_index) <= 1800 AND distance_m <= 10000
)
SELECT day, lat_index, lon_index, count(*) AS locations, sum(mean * weight) / sum(weight) AS pm25
FROM near JOIN days USING (location_id)
GROUP BY ALL
