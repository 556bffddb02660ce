-- One-minute windows over three-hour batches, each held against the batches two and more before.
-- uses: parsed_messages
WITH batched AS (
    SELECT *, dense_rank() OVER (ORDER BY time_bucket(INTERVAL 3 HOUR, broker_ts)) AS batch
    FROM parsed_messages
), marked AS (
    SELECT *, max(event_ts) OVER (
        ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS newest
    FROM batched
    WHERE rejection IS NULL
), kept AS (
    SELECT * FROM marked
    WHERE newest IS NULL OR event_ts > date_trunc('millisecond', newest) - INTERVAL 15 MINUTE
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sensor_id, event_ts, parameter_id ORDER BY broker_ts, msg_id)
)
SELECT sensor_id, parameter_name, units, location_id,
    date_trunc('minute', event_ts) AS window_start, avg(value) AS avg_value, count(*) AS count
FROM kept
GROUP BY ALL
