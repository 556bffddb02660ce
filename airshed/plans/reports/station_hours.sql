-- The mean per location, parameter and hour.
-- uses: measurements
SELECT location_id, parameter_id, date_trunc('hour', event_ts) AS hour_start, avg(value) AS mean
FROM measurements
WHERE location_id IS NOT NULL
GROUP BY ALL
