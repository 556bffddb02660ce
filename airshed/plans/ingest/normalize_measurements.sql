-- The page records of registered sensors.
-- uses: page_records, current_sensors
SELECT page_id, pos,
    source, sensor_id, location_id, parameter_id, parameter_name, units, display_name, value,
    datetime_utc, datetime_local, lat, lon, ingested_at_utc
FROM page_records JOIN current_sensors USING (sensor_id)
