-- The items per hour and per day.
WITH items AS (
    SELECT *,
        CASE WHEN regexp_full_match(window_start_utc,
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
            THEN try_cast(
                regexp_replace(window_start_utc, '^(.{19}(\.\d+)?)$', '\1Z') AS TIMESTAMPTZ)
        END AT TIME ZONE 'UTC' AS started
    FROM serving_items
)
SELECT level, pk, units, date_trunc(level, started) AS period_start, count(*) AS items,
    sum(count)::BIGINT AS count, sum(avg_value::DOUBLE * count) / sum(count) AS avg_value,
    max(avg_value)::DOUBLE AS peak_avg, first(sk ORDER BY avg_value DESC, sk) AS peak_sk
FROM items, (VALUES ('hour'), ('day')) AS levels (level)
WHERE avg_value IS NOT NULL AND count > 0 AND started IS NOT NULL
GROUP BY ALL
