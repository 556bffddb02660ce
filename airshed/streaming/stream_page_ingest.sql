-- The first landed copy of each valid reading in the pages of registered sensors.
-- uses: page_records, current_sensors
SELECT sensor_id, event_ts, parameter_id, page_id, location_id, value, lat, lon
FROM page_records JOIN current_sensors USING (sensor_id)
WHERE value IS NOT NULL AND event_ts IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY sensor_id, event_ts, parameter_id ORDER BY fetched_at, page_id, pos)
