-- The totals of a cycle over the whole network.
-- uses: new_records, current_sensors
SELECT count(*) AS events_sent, count(DISTINCT sensor_id) AS sensors_with_data,
    (SELECT count(*) FROM current_sensors) AS sensors_read
FROM new_records JOIN current_sensors USING (sensor_id)
