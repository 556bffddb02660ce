-- Hourly means of the sensors' means per country and parameter.
-- uses: live_measurements, current_locations
WITH sensor_hours AS (
    SELECT country, parameter_id, date_trunc('hour', event_ts) AS hour_start, sensor_id,
        count(*) AS readings, avg(value) AS mean
    FROM live_measurements LEFT JOIN current_locations USING (location_id)
    GROUP BY ALL
)
SELECT country, parameter_id, hour_start, count(*) AS sensors, sum(readings)::BIGINT AS readings,
    avg(mean) AS avg_value, max(mean) AS max_sensor_avg
FROM sensor_hours
GROUP BY ALL
