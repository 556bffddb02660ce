-- The runs of at least three polluted hours at a location.
-- uses: hourly_pm25
WITH polluted AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY hour_start) AS place
    FROM hourly_pm25
    WHERE round(mean, 6) > 35
)
SELECT location_id, min(hour_start) AS episode_start,
    max(hour_start) + INTERVAL 1 HOUR AS episode_end, count(*)::INT AS hours,
    max(mean) AS peak_value, avg(mean) AS mean_value
FROM polluted
GROUP BY location_id, hour_start - to_hours(place)
HAVING count(*) >= 3
