-- The fetched readings before their sensor's cursor that no valid message carries.
-- uses: page_records, current_sensors, first_arrivals
SELECT sensor_id, event_ts, parameter_id, page_id, value
FROM page_records r JOIN current_sensors USING (sensor_id) JOIN sensor_cursors USING (sensor_id)
WHERE value IS NOT NULL AND event_ts < (cursor_ts AT TIME ZONE 'UTC') AND NOT EXISTS (
    SELECT 1 FROM first_arrivals m
    WHERE m.sensor_id = r.sensor_id AND m.event_ts = r.event_ts
        AND m.parameter_id IS NOT DISTINCT FROM r.parameter_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY sensor_id, event_ts, parameter_id ORDER BY page_id, pos)
