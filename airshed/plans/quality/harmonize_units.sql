-- The measurements in standard units.
-- uses: measurements
WITH plain AS (
    SELECT reading_id, sensor_id, event_ts, value, lower(trim(parameter_name, ' ')) AS quantity,
        translate(lower(trim(units, ' ')), 'µμ³', 'uu3') AS unit,
        CASE quantity WHEN 'no2' THEN 46.01 WHEN 'o3' THEN 48.00 WHEN 'co' THEN 28.01
            WHEN 'so2' THEN 64.07 END AS mass
    FROM measurements
)
SELECT reading_id, sensor_id, event_ts, quantity,
    CASE WHEN unit IN ('ug/m3', 'c', '%', 'percent') THEN value
        WHEN unit = 'f' THEN (value - 32) / 1.8
        WHEN unit = 'ppb' THEN value * mass / 24.45
        WHEN unit = 'ppm' THEN value * mass / 24.45 * 1000 END AS std_value,
    CASE WHEN unit IN ('c', 'f') THEN 'c'
        WHEN unit IN ('%', 'percent') THEN '%'
        WHEN std_value IS NOT NULL THEN 'ug/m3' END AS std_units
FROM plain
