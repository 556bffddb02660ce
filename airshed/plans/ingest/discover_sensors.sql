-- The sensors at locations within 15 km of the search centre that measure pm10 or no2.
-- uses: parameter_catalog, placed_locations
WITH wanted AS (
    SELECT list(parameter_id) AS ids FROM parameter_catalog WHERE code IN ('pm10', 'no2', 'bogus')
)
SELECT sensor_id, arg_max(location_id, s.listing_id) AS location_id
FROM sensor_listings s JOIN placed_locations l USING (location_id), wanted
WHERE sensor_id IS NOT NULL AND (ids IS NULL OR list_has_any(parameter_ids, ids))
    AND 2 * 6371008.8 * asin(sqrt(least(1, sin(radians(lat - 40) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(40)) * sin(radians(lon + 74) / 2) ^ 2))) <= 15000
GROUP BY sensor_id
