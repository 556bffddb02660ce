-- The last revision of each one-minute window.
-- uses: first_arrivals
SELECT sensor_id, parameter_name, units, location_id,
    date_trunc('minute', event_ts)::VARCHAR AS window_start_utc,
    (date_trunc('minute', event_ts) + INTERVAL 1 MINUTE)::VARCHAR AS window_end_utc,
    avg(value) AS avg_value, count(*) AS count
FROM first_arrivals
GROUP BY ALL
