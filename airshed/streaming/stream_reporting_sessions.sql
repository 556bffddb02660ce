-- Each sensor's periods without a pause above 90 minutes.
-- uses: first_arrivals
WITH steps AS (
    SELECT sensor_id, event_ts,
        lag(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS previous_ts
    FROM first_arrivals
    WHERE sensor_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (event_ts > previous_ts + INTERVAL 90 MINUTE)
        OVER (PARTITION BY sensor_id ORDER BY event_ts) AS session
    FROM steps
)
SELECT sensor_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS readings
FROM numbered
GROUP BY sensor_id, session
