-- The ten highest daily means per country and day.
-- uses: hourly_pm25, current_locations
WITH days AS (
    SELECT location_id, hour_start::DATE AS day, avg(mean) AS daily_mean, count(*)::INT AS hours
    FROM hourly_pm25
    GROUP BY ALL
)
SELECT country, day, (row_number() OVER (
        PARTITION BY country, day ORDER BY round(daily_mean, 6) DESC, location_id))::INT AS rank,
    location_id, daily_mean, hours
FROM days JOIN current_locations USING (location_id)
WHERE hours >= 18 AND country IS NOT NULL
QUALIFY rank <= 10
