-- A breadth-first search from all monitors in steps of at most 3 km.
-- uses: location_distances
WITH RECURSIVE used AS (
    SELECT * FROM placed_locations WHERE NOT (lat = 0 AND lon = 0)
), links AS (
    SELECT a, b FROM location_distances WHERE distance_m <= 3000 AND NOT at_placeholder
), reached (location_id, hops, monitor_id) USING KEY (location_id) AS (
    SELECT location_id, 0, location_id FROM used WHERE is_monitor
    UNION ALL
    SELECT b, min(hops) + 1, min(monitor_id)
    FROM reached JOIN links ON a = location_id
    WHERE b NOT IN (SELECT location_id FROM recurring.reached)
    GROUP BY b
)
SELECT location_id, hops, monitor_id FROM used LEFT JOIN reached USING (location_id)
