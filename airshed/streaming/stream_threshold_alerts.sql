-- Alerts, each running from the first high reading before a clearing one up to that one.
-- uses: live_measurements
WITH stretches AS (
    SELECT sensor_id, event_ts, value, min(event_ts) FILTER (value < 25)
        OVER (PARTITION BY sensor_id ORDER BY event_ts DESC) AS cleared_at
    FROM live_measurements
    WHERE parameter_id = 1 AND value BETWEEN 0 AND 1000
), raised AS (
    SELECT *, min(event_ts) FILTER (value >= 35)
        OVER (PARTITION BY sensor_id, cleared_at) AS raised_at
    FROM stretches
)
SELECT sensor_id, raised_at, cleared_at, count(*) AS readings, max(value) AS peak_value
FROM raised
WHERE event_ts >= raised_at AND value >= 25
GROUP BY ALL
