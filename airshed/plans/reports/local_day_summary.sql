-- Figures per location, parameter and local date.
-- uses: measurements
SELECT location_id, parameter_id,
    CASE WHEN has_local_time THEN datetime_local[:10]::DATE ELSE event_ts::DATE END AS local_day,
    count(*) AS readings, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, median(value) AS median_value
FROM measurements
WHERE location_id IS NOT NULL
GROUP BY ALL
