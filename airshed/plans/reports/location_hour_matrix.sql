-- The mean of each quantity per location and hour.
-- uses: harmonize_units
SELECT location_id, date_trunc('hour', event_ts) AS hour_start,
    avg(std_value) FILTER (quantity = 'pm25') AS pm25,
    avg(std_value) FILTER (quantity = 'pm10') AS pm10,
    avg(std_value) FILTER (quantity = 'no2') AS no2,
    avg(std_value) FILTER (quantity = 'o3') AS o3,
    avg(std_value) FILTER (quantity = 'co') AS co,
    avg(std_value) FILTER (quantity = 'so2') AS so2,
    avg(std_value) FILTER (quantity = 'temperature') AS temperature,
    avg(std_value) FILTER (quantity = 'humidity') AS humidity,
    count(*) AS readings
FROM harmonize_units JOIN readings USING (reading_id)
WHERE location_id IS NOT NULL AND std_units = CASE
    WHEN quantity IN ('pm25', 'pm10', 'no2', 'o3', 'co', 'so2') THEN 'ug/m3'
    WHEN quantity = 'temperature' THEN 'c'
    WHEN quantity = 'humidity' THEN '%' END
GROUP BY ALL
