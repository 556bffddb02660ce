-- The trend in each low-cost sensor's ratio to its nearest monitor.
-- uses: hourly_pm25, nearest_monitors
WITH sensor_hours AS (
    SELECT sensor_id, location_id, date_trunc('hour', event_ts) AS hour_start, avg(value) AS mean
    FROM pm25_readings
    GROUP BY ALL
)
SELECT sensor_id, s.location_id, monitor_id, count(*) AS hours, avg(s.mean / m.mean) AS mean_ratio,
    regr_slope(s.mean / m.mean, epoch(s.hour_start) / 3600) * 24 AS drift_per_day
FROM sensor_hours s
JOIN nearest_monitors n ON n.location_id = s.location_id AND rank = 1
JOIN hourly_pm25 m ON m.location_id = monitor_id AND m.hour_start = s.hour_start
WHERE round(m.mean, 6) >= 1
GROUP BY ALL
HAVING count(*) >= 48
