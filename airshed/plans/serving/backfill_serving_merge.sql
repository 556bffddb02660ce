-- The serving store with the archive's windows merged in.
-- uses: clean_readings
WITH windows AS (
    SELECT sensor_id, parameter_name, units, location_id,
        date_trunc('minute', event_ts)::VARCHAR AS window_start_utc,
        (date_trunc('minute', event_ts) + INTERVAL 1 MINUTE)::VARCHAR AS window_end_utc,
        avg(value) AS avg_value, count(*) AS count
    FROM clean_readings
    GROUP BY ALL
), items AS (
    SELECT sensor_id || '#' || coalesce(parameter_name, 'None') AS pk, window_end_utc AS sk,
        sensor_id, parameter_name, coalesce(w.units, '') AS units, location_id,
        window_start_utc, window_end_utc,
        CASE WHEN abs(avg_value) < 1e20 THEN avg_value END AS avg_value, count
    FROM windows w
    WHERE sensor_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pk, sk
        ORDER BY count DESC, w.units DESC, location_id DESC, parameter_name DESC)
)
SELECT items.*, CASE WHEN stored.pk IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM items LEFT JOIN serving_items stored USING (pk, sk)
UNION ALL
SELECT * REPLACE (avg_value::DOUBLE AS avg_value), 'kept'
FROM serving_items ANTI JOIN items USING (pk, sk)
