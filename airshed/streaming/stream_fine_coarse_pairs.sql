-- The fine and coarse readings of a location that lie within 30 seconds.
-- uses: live_measurements
SELECT location_id, f.sensor_id AS fine_sensor_id, f.event_ts AS fine_ts,
    c.sensor_id AS coarse_sensor_id, c.event_ts AS coarse_ts, f.value AS pm25, c.value AS pm10,
    f.value / nullif(c.value, 0) AS ratio, f.value > c.value AS inconsistent
FROM live_measurements f JOIN live_measurements c USING (location_id)
WHERE f.parameter_id = 1 AND f.value BETWEEN 0 AND 1000
    AND c.parameter_id = 2 AND c.value BETWEEN 0 AND 1000
    AND abs(epoch_us(f.event_ts) - epoch_us(c.event_ts)) <= 30000000
