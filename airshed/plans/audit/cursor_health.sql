-- The state of each sensor's cursor and fetches.
-- uses: current_sensors
WITH fetches AS (
    SELECT sensor_id, page_id, fetched_at,
        CASE WHEN json_valid(body) THEN json_type(body, '$.results') = 'ARRAY' END AS succeeded
    FROM measurement_pages
), sensors AS (
    SELECT sensor_id, c.cursor_ts AT TIME ZONE 'UTC' AS cursor_ts,
        CASE WHEN location_id IS NULL THEN 'unlisted'
            WHEN c.cursor_ts IS NULL THEN 'no_cursor'
            WHEN c.cursor_ts > TIMESTAMPTZ '2025-03-11 18:00:00Z' THEN 'future'
            WHEN c.cursor_ts < TIMESTAMPTZ '2025-03-10 18:00:00Z' THEN 'stale'
            ELSE 'current' END AS status
    FROM current_sensors FULL JOIN sensor_cursors c USING (sensor_id)
)
SELECT s.*, count(page_id) AS pages, count(page_id) - count(*) FILTER (succeeded) AS failed_pages,
    max(fetched_at) FILTER (succeeded) AT TIME ZONE 'UTC' AS last_success_at
FROM sensors s LEFT JOIN fetches f ON f.sensor_id = s.sensor_id
GROUP BY ALL
