-- The first, last, lowest and highest reading of each series in each six hours.
-- uses: measurements
SELECT sensor_id, parameter_id, event_ts, time_bucket(INTERVAL 6 HOUR, event_ts) AS bucket_start,
    value,
    row_number() OVER (bucket ORDER BY event_ts) = 1 AS is_first,
    row_number() OVER (bucket ORDER BY event_ts DESC) = 1 AS is_last,
    row_number() OVER (bucket ORDER BY value, event_ts) = 1 AS is_min,
    row_number() OVER (bucket ORDER BY value DESC, event_ts) = 1 AS is_max
FROM measurements
WINDOW bucket AS (PARTITION BY sensor_id, parameter_id, bucket_start)
QUALIFY is_first OR is_last OR is_min OR is_max
