-- The clean topic.
-- uses: first_arrivals
SELECT source, sensor_id, location_id, parameter_id, parameter_name, units, display_name, value,
    datetime_utc, datetime_local, lat, lon, ingested_at_utc, event_ts::VARCHAR AS event_ts
FROM first_arrivals
