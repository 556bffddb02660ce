-- The cursors before and after a cycle over the whole network.
-- uses: new_records, current_sensors
WITH newest AS (
    SELECT sensor_id, max(event_ts) AS newest_ts
    FROM new_records JOIN current_sensors USING (sensor_id)
    GROUP BY sensor_id
)
SELECT sensor_id, old.cursor_ts AT TIME ZONE 'UTC' AS previous_ts,
    coalesce(newest_ts, previous_ts) AS cursor_ts
FROM sensor_cursors old FULL JOIN newest USING (sensor_id)
