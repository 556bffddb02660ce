-- The page records at or after their sensor's cursor, or the lookback bound.
-- uses: page_records
SELECT page_records.*
FROM page_records LEFT JOIN sensor_cursors USING (sensor_id)
WHERE event_ts >= coalesce(cursor_ts AT TIME ZONE 'UTC', TIMESTAMP '2025-03-10 18:00:00')
