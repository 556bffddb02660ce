-- Each window in the three outputs after a restart, which drops what is behind the watermark.
-- uses: parsed_messages
WITH valid AS (
    SELECT *, broker_ts >= TIMESTAMP '2025-03-10 12:02:00' AS after_restart
    FROM parsed_messages
    WHERE rejection IS NULL
), kept AS (
    SELECT *
    FROM valid, (SELECT max(event_ts) AS newest FROM valid WHERE NOT after_restart)
    WHERE NOT after_restart OR newest IS NULL
        OR event_ts > date_trunc('millisecond', newest) - INTERVAL 15 MINUTE
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sensor_id, event_ts, parameter_id ORDER BY broker_ts, msg_id)
), windows AS (
    SELECT sensor_id, parameter_name, units, location_id,
        date_trunc('minute', event_ts)::VARCHAR AS window_start_utc, count(*) AS clean_count,
        count(*) AS count, avg(value) AS avg_value, max(after_restart) AS changed_later
    FROM kept
    GROUP BY ALL
)
SELECT * EXCLUDE (changed_later),
    CASE WHEN sensor_id IS NOT NULL THEN first_value(count) OVER (
        PARTITION BY sensor_id, coalesce(parameter_name, 'None'), window_start_utc
        ORDER BY changed_later DESC, count DESC) END AS item_count
FROM windows
