-- The table of clean readings.
-- uses: clean_readings
SELECT reading_id,
    source, sensor_id, location_id, parameter_id, parameter_name, units, display_name, value,
    datetime_utc, datetime_local, lat, lon, ingested_at_utc, event_ts, event_ts::DATE AS event_date
FROM clean_readings
