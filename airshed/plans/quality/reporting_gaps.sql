-- The pauses above 90 minutes between a sensor's consecutive readings.
-- uses: clean_readings
WITH steps AS (
    SELECT sensor_id, location_id, event_ts AS gap_start,
        lead(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id) AS gap_end
    FROM clean_readings
    WHERE sensor_id IS NOT NULL
    QUALIFY gap_end > gap_start + INTERVAL 90 MINUTE
)
SELECT sensor_id, gap_start, gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds, location_id,
    CASE WHEN location_id IS NOT NULL THEN NOT EXISTS (
        SELECT 1 FROM clean_readings r
        WHERE r.location_id = s.location_id AND r.sensor_id <> s.sensor_id
            AND r.event_ts > gap_start AND r.event_ts < gap_end) END AS station_silent
FROM steps s
