-- Each listed sensor's number of new events, and the newest of them.
-- uses: new_records, current_sensors
SELECT sensor_id, count(event_ts) AS events, max(event_ts) AS newest_ts
FROM current_sensors LEFT JOIN new_records USING (sensor_id)
GROUP BY sensor_id
