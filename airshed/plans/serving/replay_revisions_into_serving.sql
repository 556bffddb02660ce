-- The serving store with the revisions merged in that are ahead of it.
-- uses: fold_window_revisions
WITH offered AS (
    SELECT sensor_id || '#' || coalesce(parameter_name, 'None') AS pk, window_end_utc AS sk,
        sensor_id, parameter_name, coalesce(w.units, '') AS units, location_id,
        window_start_utc, window_end_utc,
        CASE WHEN abs(avg_value) < 1e20 THEN avg_value END AS avg_value, count
    FROM fold_window_revisions w
    WHERE sensor_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pk, sk
        ORDER BY count DESC, w.units DESC, location_id DESC, parameter_name DESC)
), items AS (
    SELECT offered.* FROM offered LEFT JOIN serving_items stored USING (pk, sk)
    WHERE stored.count IS NULL OR offered.count > stored.count
)
SELECT items.*, CASE WHEN stored.pk IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM items LEFT JOIN serving_items stored USING (pk, sk)
UNION ALL
SELECT * REPLACE (avg_value::DOUBLE AS avg_value), 'kept'
FROM serving_items ANTI JOIN items USING (pk, sk)
