-- What two complete cycles publish: one over the early pages, and one over all.
-- uses: new_records, current_sensors
WITH events AS (
    SELECT *, fetched_at < TIMESTAMPTZ '2025-03-11 06:00:00Z' AS early,
        max(event_ts) FILTER (early) OVER (PARTITION BY sensor_id) AS first_cursor
    FROM new_records JOIN current_sensors USING (sensor_id)
)
SELECT sensor_id, count(DISTINCT (event_ts, parameter_id)) AS readings, min(event_ts) AS first_ts,
    max(event_ts) AS cursor_ts
FROM events
WHERE early OR first_cursor IS NULL OR event_ts >= first_cursor
GROUP BY sensor_id
