-- The long runs of equal values in each series.
-- uses: measurements
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, parameter_id ORDER BY event_ts)
        - row_number() OVER (PARTITION BY sensor_id, parameter_id, value ORDER BY event_ts) AS run
    FROM measurements
)
SELECT sensor_id, parameter_id, min(event_ts) AS run_start, max(event_ts) AS run_end, value,
    count(*) AS readings
FROM numbered
GROUP BY sensor_id, parameter_id, value, run
HAVING readings >= 6 AND run_end >= run_start + INTERVAL 3 HOUR
