-- Connected polluted hours, found by passing on the lowest cell number until nothing changes.
-- uses: hourly_pm25, location_distances
WITH RECURSIVE cells AS (
    SELECT *, row_number() OVER (ORDER BY hour_start, location_id) AS cell
    FROM hourly_pm25 SEMI JOIN placed_locations USING (location_id)
    WHERE round(mean, 6) > 35
), links AS MATERIALIZED (
    SELECT x.cell AS here, y.cell AS there
    FROM location_distances
    JOIN cells x ON x.location_id = a
    JOIN cells y ON y.location_id = b AND y.hour_start = x.hour_start
    WHERE distance_m <= 10000
    UNION ALL
    SELECT x.cell, y.cell
    FROM cells x JOIN cells y USING (location_id)
    WHERE abs(date_diff('hour', x.hour_start, y.hour_start)) = 1
), lowest (cell, event) USING KEY (cell) AS (
    SELECT cell, cell FROM cells
    UNION ALL
    SELECT there, min(changed.event)
    FROM lowest changed
    JOIN links ON here = changed.cell
    JOIN recurring.lowest known ON known.cell = there
    WHERE changed.event < known.event
    GROUP BY there
)
SELECT min(hour_start) AS event_start, arg_min(location_id, cell) AS first_location_id,
    max(hour_start) + INTERVAL 1 HOUR AS event_end, count(*) AS cells,
    count(DISTINCT location_id) AS locations, max(mean) AS peak_value
FROM cells JOIN lowest USING (cell)
GROUP BY event
