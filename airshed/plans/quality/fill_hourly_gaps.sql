-- Hourly means, and points on the line across each gap of up to six hours.
-- uses: measurements
WITH hours AS (
    SELECT sensor_id, parameter_id, date_trunc('hour', event_ts) AS hour_start, avg(value) AS value
    FROM measurements
    GROUP BY ALL
), gaps AS (
    SELECT *, lead(value) OVER in_order AS next_value,
        date_diff('hour', hour_start, lead(hour_start) OVER in_order) AS apart
    FROM hours
    WINDOW in_order AS (PARTITION BY sensor_id, parameter_id ORDER BY hour_start)
)
SELECT *, false AS filled FROM hours
UNION ALL
SELECT sensor_id, parameter_id, hour_start + to_hours(step),
    (value * (apart - step) + next_value * step) / apart, true
FROM gaps, range(1, 7) AS steps (step)
WHERE step < apart AND apart <= 7
