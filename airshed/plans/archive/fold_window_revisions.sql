-- The revision with the largest count of each window.
WITH texts AS (
    SELECT msg_id, broker_ts AT TIME ZONE 'UTC' AS broker_ts, payload, try(decode(payload)) AS text
    FROM agg_messages
), documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS j FROM texts
)
SELECT CASE WHEN json_type(j, '$.sensor_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(j ->> '$.sensor_id' AS BIGINT) END AS sensor_id,
    j ->> '$.parameter_name' AS parameter_name, j ->> '$.units' AS units,
    CASE WHEN json_type(j, '$.location_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(j ->> '$.location_id' AS BIGINT) END AS location_id,
    j ->> '$.window_start_utc' AS window_start_utc, j ->> '$.window_end_utc' AS window_end_utc,
    try_cast(j ->> '$.avg_value' AS DOUBLE) AS avg_value,
    CASE WHEN json_type(j, '$.count') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(j ->> '$.count' AS BIGINT) END AS count,
    count(DISTINCT count) OVER same_window AS revisions
FROM documents
WHERE window_start_utc IS NOT NULL AND window_end_utc IS NOT NULL AND count IS NOT NULL
WINDOW same_window AS (
    PARTITION BY sensor_id, parameter_name, units, location_id, window_start_utc, window_end_utc)
QUALIFY row_number() OVER (same_window ORDER BY count DESC, broker_ts DESC, msg_id DESC) = 1
