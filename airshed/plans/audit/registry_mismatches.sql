-- The archived events that disagree with the registry.
-- uses: current_sensors
SELECT r.sensor_id, r.location_id,
    CASE WHEN r.sensor_id IS NULL THEN 'no_sensor'
        WHEN s.sensor_id IS NULL THEN 'unlisted'
        WHEN r.location_id IS NULL THEN 'no_location'
        WHEN r.location_id <> s.location_id THEN 'other_location' END AS problem,
    s.location_id AS registry_location_id, count(*) AS events,
    min(broker_ts) AT TIME ZONE 'UTC' AS first_seen, max(broker_ts) AT TIME ZONE 'UTC' AS last_seen
FROM readings r LEFT JOIN current_sensors s ON s.sensor_id = r.sensor_id
WHERE problem IS NOT NULL
GROUP BY ALL
