-- Each event's own coordinates, or else its station's.
-- uses: current_sensors, placed_locations
WITH events AS (
    SELECT reading_id, coalesce(r.location_id, s.location_id) AS location_id,
        coordinates.lat AS lat, coordinates.lon AS lon,
        isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180
            AND NOT (lat = 40 AND lon = -74) AS own
    FROM readings r LEFT JOIN current_sensors s USING (sensor_id)
)
SELECT reading_id, e.location_id, if(own, e.lat, l.lat) AS lat, if(own, e.lon, l.lon) AS lon,
    CASE WHEN own THEN 'event' WHEN l.lat IS NOT NULL THEN 'catalog' ELSE 'none' END AS origin
FROM events e LEFT JOIN placed_locations l USING (location_id)
