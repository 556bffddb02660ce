-- The two newest readings of each series.
-- uses: live_measurements
SELECT sensor_id, parameter_id, event_ts, value, location_id,
    lead(event_ts) OVER newest_first AS previous_ts, lead(value) OVER newest_first AS previous_value
FROM live_measurements
WHERE event_ts <= broker_ts + INTERVAL 1 HOUR
WINDOW newest_first AS (PARTITION BY sensor_id, parameter_id ORDER BY event_ts DESC)
QUALIFY row_number() OVER newest_first = 1
