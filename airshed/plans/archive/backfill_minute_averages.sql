-- The mean and count per series and minute over the archive.
-- uses: clean_readings
SELECT sensor_id, parameter_name, units, location_id,
    date_trunc('minute', event_ts) AS window_start,
    date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
    avg(value) AS avg_value, count(*) AS count
FROM clean_readings
GROUP BY ALL
