-- The distribution of each sensor's delivery lag.
-- uses: clean_readings
WITH lags AS (
    SELECT sensor_id, (epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6 AS lag
    FROM clean_readings
    WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, count(*) AS readings,
    list_sort(list(lag))[(count(*) + 1) // 2] AS median_lag_s,
    list_sort(list(lag))[(95 * count(*) + 99) // 100] AS p95_lag_s, max(lag) AS max_lag_s,
    count(*) FILTER (lag > 900) AS late, count(*) FILTER (lag < 0) AS ahead,
    median_lag_s < 0 AS clock_fast
FROM lags
GROUP BY sensor_id
