-- The page records of listed sensors that their cursors have not passed.
-- uses: new_records, current_sensors
SELECT page_id, pos, sensor_id, event_ts, parameter_id, location_id, value
FROM new_records JOIN current_sensors USING (sensor_id)
