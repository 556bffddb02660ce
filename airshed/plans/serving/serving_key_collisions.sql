-- The item keys that several windows share.
-- uses: backfill_minute_averages
SELECT sensor_id || '#' || coalesce(parameter_name, 'None') AS pk, window_end::VARCHAR AS sk,
    count(*) AS windows, sum(count)::BIGINT AS readings,
    (sum(count) - max(count))::BIGINT AS hidden_readings
FROM backfill_minute_averages
WHERE sensor_id IS NOT NULL
GROUP BY ALL
HAVING windows > 1
