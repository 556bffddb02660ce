-- The sensors listed under the locations of each scope.
-- uses: scope_locations
SELECT scope_id, sensor_id, arg_max(location_id, listing_id) AS location_id
FROM scope_locations JOIN sensor_listings USING (location_id)
WHERE sensor_id IS NOT NULL
GROUP BY ALL
