-- The events that one polling cycle publishes.
-- uses: new_records, sensors_in_box
SELECT source, sensor_id, location_id, parameter_id, parameter_name, units, display_name, value,
    datetime_utc, datetime_local, lat, lon, ingested_at_utc
FROM new_records JOIN sensors_in_box USING (sensor_id)
