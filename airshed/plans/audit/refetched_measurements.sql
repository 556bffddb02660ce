-- Each listed sensor's valid page records, and how many of them repeat a reading.
-- uses: page_records, current_sensors
WITH distinct_readings AS (
    SELECT sensor_id, count(*) AS copies, count(DISTINCT value) AS different_values
    FROM page_records JOIN current_sensors USING (sensor_id)
    WHERE value IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY sensor_id, event_ts, parameter_id
)
SELECT sensor_id, sum(copies)::BIGINT AS records, count(*) AS readings,
    sum(copies - 1)::BIGINT AS refetched, count(*) FILTER (different_values > 1) AS corrected
FROM distinct_readings
GROUP BY sensor_id
