-- The latest location of each listed sensor.
SELECT sensor_id, arg_max(location_id, listing_id) AS location_id
FROM sensor_listings
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
