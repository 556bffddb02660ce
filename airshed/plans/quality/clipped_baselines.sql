-- The mean and deviation of each series once clipping at three deviations removes no more.
-- uses: measurements
WITH RECURSIVE passes AS (
    SELECT sensor_id, parameter_id, count(*) AS readings, list(value) AS remaining, 0 AS rounds
    FROM measurements
    GROUP BY sensor_id, parameter_id
    UNION ALL
    SELECT sensor_id, parameter_id, readings,
        [x FOR x IN remaining IF abs(x - mean) - 3 * spread <= 1e-9] AS ordinary, rounds + 1
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS spread FROM passes)
    WHERE len(ordinary) < len(remaining)
)
SELECT sensor_id, parameter_id, readings, len(remaining) AS kept, list_avg(remaining) AS baseline,
    list_stddev_pop(remaining) AS spread, rounds
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY sensor_id, parameter_id)
