-- The sensors at locations in the polling cycle's box that measure pm25 or no2.
-- uses: parameter_catalog, placed_locations
WITH wanted AS (
    SELECT list(parameter_id) AS ids FROM parameter_catalog WHERE code IN ('pm25', 'no2', 'bogus')
)
SELECT sensor_id, arg_max(location_id, s.listing_id) AS location_id
FROM sensor_listings s JOIN placed_locations l USING (location_id), wanted
WHERE sensor_id IS NOT NULL AND (ids IS NULL OR list_has_any(parameter_ids, ids))
    AND lon BETWEEN -170 AND 120 AND lat BETWEEN -30 AND 60
GROUP BY sensor_id
