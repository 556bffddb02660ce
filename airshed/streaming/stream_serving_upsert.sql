-- The serving store after the raw topic has been streamed into it.
-- uses: stream_minute_revisions
WITH items AS (
    SELECT sensor_id || '#' || coalesce(parameter_name, 'None') AS pk, window_end_utc AS sk,
        sensor_id, parameter_name, coalesce(w.units, '') AS units, location_id,
        window_start_utc, window_end_utc,
        CASE WHEN abs(avg_value) < 1e20 THEN avg_value END AS avg_value, count
    FROM stream_minute_revisions w
    WHERE sensor_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pk, sk
        ORDER BY count DESC, w.units DESC, location_id DESC, parameter_name DESC)
)
SELECT * FROM items
UNION ALL
SELECT * REPLACE (avg_value::DOUBLE AS avg_value) FROM serving_items ANTI JOIN items USING (pk, sk)
