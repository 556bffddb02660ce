-- How the hourly means of each two locations within 5 km agree.
-- uses: hourly_pm25, location_distances
WITH shared AS (
    SELECT a, b, distance_m, round(x.mean, 6) AS x, round(y.mean, 6) AS y
    FROM location_distances
    JOIN hourly_pm25 x ON x.location_id = a
    JOIN hourly_pm25 y ON y.location_id = b AND y.hour_start = x.hour_start
    WHERE a < b AND distance_m <= 5000
)
SELECT a AS location_a, b AS location_b, distance_m, count(*) AS shared_hours,
    avg(abs(x - y)) AS mean_abs_difference,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM shared
GROUP BY a, b, distance_m
HAVING shared_hours >= 24
