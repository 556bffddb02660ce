-- The means of the hourly means over 8 and 24 clock hours.
-- uses: station_hours
SELECT location_id, parameter_id, hour_start, mean AS mean_1h,
    (count(*) OVER short)::INT AS hours_8,
    CASE WHEN hours_8 >= 6 THEN avg(mean) OVER short END AS mean_8h,
    (count(*) OVER long)::INT AS hours_24,
    CASE WHEN hours_24 >= 18 THEN avg(mean) OVER long END AS mean_24h
FROM station_hours
WINDOW in_order AS (PARTITION BY location_id, parameter_id ORDER BY hour_start),
    short AS (in_order RANGE INTERVAL 7 HOUR PRECEDING),
    long AS (in_order RANGE INTERVAL 23 HOUR PRECEDING)
