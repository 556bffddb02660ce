-- The runs of each sensor's readings with the same location, name and units.
-- uses: clean_readings
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id) AS place,
        place - row_number() OVER (PARTITION BY sensor_id, location_id, parameter_name, units
            ORDER BY event_ts, reading_id) AS run
    FROM clean_readings
    WHERE sensor_id IS NOT NULL AND location_id IS NOT NULL AND parameter_name IS NOT NULL
        AND units IS NOT NULL
)
SELECT sensor_id, row_number() OVER in_order AS version, location_id, parameter_name, units,
    min(event_ts) AS valid_from, lead(min(event_ts)) OVER in_order AS valid_to, count(*) AS readings
FROM numbered
GROUP BY sensor_id, location_id, parameter_name, units, run
WINDOW in_order AS (PARTITION BY sensor_id ORDER BY min(place))
