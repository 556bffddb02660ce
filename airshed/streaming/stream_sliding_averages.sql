-- Windows of 15 minutes that start every 5 minutes.
-- uses: live_measurements
SELECT location_id, parameter_id,
    time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(back) AS window_start,
    time_bucket(INTERVAL 5 MINUTE, event_ts) + to_minutes(15 - back) AS window_end,
    avg(value) AS avg_value, max(value) AS max_value, count(*) AS count
FROM live_measurements, (VALUES (0), (5), (10)) AS starts (back)
WHERE location_id IS NOT NULL
GROUP BY ALL
