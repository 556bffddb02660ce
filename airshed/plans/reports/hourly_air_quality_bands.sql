-- The highest band per location and hour.
-- uses: station_hours
WITH limits (parameter_id, steps) AS (
    VALUES (1, [12, 35, 55, 150]::DOUBLE[]), (2, [25, 50, 100, 250]), (3, [0.02, 0.05, 0.1, 0.2]),
        (4, [0.03, 0.05, 0.08, 0.12]), (10, [40, 100, 200, 400]), (11, [60, 100, 160, 240])
), banded AS (
    SELECT *, 1 + len([step FOR step IN steps IF round(mean, 6) > step]) AS band
    FROM station_hours JOIN limits USING (parameter_id)
)
SELECT location_id, hour_start, max(band)::INT AS band,
    first(parameter_id ORDER BY band DESC, parameter_id) AS dominant_parameter_id,
    count(*)::INT AS parameters
FROM banded
GROUP BY ALL
