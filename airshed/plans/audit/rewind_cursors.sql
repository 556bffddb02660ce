-- Every cursor, moved back to its first lost reading, or from the future to the lookback bound.
-- uses: lost_deliveries
WITH cursors AS (
    SELECT sensor_id, cursor_ts AT TIME ZONE 'UTC' AS previous_ts FROM sensor_cursors
)
SELECT sensor_id, previous_ts,
    least(previous_ts, min(event_ts), CASE WHEN previous_ts > TIMESTAMP '2025-03-11 18:00:00'
        THEN TIMESTAMP '2025-03-10 18:00:00' END) AS cursor_ts,
    count(event_ts) AS lost_readings
FROM cursors LEFT JOIN lost_deliveries USING (sensor_id)
GROUP BY sensor_id, previous_ts
