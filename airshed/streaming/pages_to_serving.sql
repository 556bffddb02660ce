-- The serving store after one polling cycle has been streamed into it.
-- uses: new_records, sensors_in_box
WITH kept AS (
    SELECT * FROM new_records JOIN sensors_in_box USING (sensor_id)
    WHERE value IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sensor_id, event_ts, parameter_id ORDER BY page_id, pos)
), windows AS (
    SELECT sensor_id, parameter_name, units, location_id,
        date_trunc('minute', event_ts)::VARCHAR AS window_start_utc,
        (date_trunc('minute', event_ts) + INTERVAL 1 MINUTE)::VARCHAR AS window_end_utc,
        avg(value) AS avg_value, count(*) AS count
    FROM kept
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
SELECT * FROM items
UNION ALL
SELECT * REPLACE (avg_value::DOUBLE AS avg_value) FROM serving_items ANTI JOIN items USING (pk, sk)
