-- The readings far from the median of the eleven around them.
-- uses: measurements
WITH framed AS (
    SELECT *, list(value) OVER (PARTITION BY sensor_id, parameter_id ORDER BY event_ts
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS around
    FROM measurements
), centred AS (
    SELECT *, list_median(around) AS local_median FROM framed WHERE len(around) = 11
)
SELECT sensor_id, parameter_id, event_ts, value, local_median,
    list_median([abs(near - local_median) FOR near IN around]) AS local_spread
FROM centred
WHERE local_spread > 0 AND abs(value - local_median) - 6 * local_spread > 1e-9
