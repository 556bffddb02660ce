-- The hours that each registered sensor covered on each day of the report week.
-- uses: valid_copies, current_sensors
SELECT s.sensor_id, day::DATE AS day, s.location_id,
    count(DISTINCT hour(event_ts))::INT AS hours_reported, hours_reported >= 18 AS complete
FROM current_sensors s
CROSS JOIN generate_series(DATE '2025-03-03', DATE '2025-03-09', INTERVAL 1 DAY) AS week (day)
LEFT JOIN (SELECT * FROM valid_copies WHERE value > -999 AND value < 9999) r
    ON r.sensor_id = s.sensor_id AND date_trunc('day', event_ts) = week.day
GROUP BY s.sensor_id, week.day, s.location_id
