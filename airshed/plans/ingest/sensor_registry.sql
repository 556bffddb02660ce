-- Every sensor in polling order, with its location's details.
-- uses: current_locations
WITH sensors AS (
    SELECT sensor_id, arg_max(location_id, listing_id) AS location_id,
        count(DISTINCT location_id) AS listed_locations
    FROM sensor_listings
    WHERE sensor_id IS NOT NULL
    GROUP BY sensor_id
)
SELECT sensor_id, row_number() OVER (ORDER BY sensor_id) AS poll_order, location_id,
    listed_locations, name AS location_name, country, provider, is_monitor, lat, lon
FROM sensors LEFT JOIN current_locations USING (location_id)
