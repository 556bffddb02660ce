-- Readings, sensors and locations under every subtotal.
-- uses: clean_readings, current_locations
SELECT grouping(country, provider, parameter_id)::INT AS level, country, provider, parameter_id,
    count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
    count(DISTINCT location_id) AS locations
FROM clean_readings LEFT JOIN current_locations USING (location_id)
WHERE sensor_id IS NOT NULL AND parameter_id IS NOT NULL
GROUP BY CUBE (country, provider, parameter_id)
HAVING count(*) > 0
