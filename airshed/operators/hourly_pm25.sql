-- The mean fine-particle level per location and hour.
-- uses: pm25_readings
SELECT location_id, date_trunc('hour', event_ts) AS hour_start, avg(value) AS mean
FROM pm25_readings
GROUP BY ALL
