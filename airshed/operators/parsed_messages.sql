-- Every raw message as a flat event, with the reason for which it is rejected, if any.
WITH texts AS (
    SELECT msg_id, broker_ts AT TIME ZONE 'UTC' AS broker_ts, payload, try(decode(payload)) AS text
    FROM raw_messages
), documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS j FROM texts
)
SELECT msg_id, broker_ts, payload, j ->> '$.source' AS source,
    CASE WHEN json_type(j, '$.sensor_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(j ->> '$.sensor_id' AS BIGINT) END AS sensor_id,
    CASE WHEN json_type(j, '$.location_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(j ->> '$.location_id' AS BIGINT) END AS location_id,
    CASE WHEN json_type(j, '$.parameter.id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(j ->> '$.parameter.id' AS INT) END AS parameter_id,
    j ->> '$.parameter.name' AS parameter_name, j ->> '$.parameter.units' AS units,
    j ->> '$.parameter.display_name' AS display_name,
    CASE WHEN json_type(j, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (j ->> '$.value')::DOUBLE END AS value,
    j ->> '$.datetime_utc' AS datetime_utc, j ->> '$.datetime_local' AS datetime_local,
    CASE WHEN json_type(j, '$.coordinates.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (j ->> '$.coordinates.lat')::DOUBLE END AS lat,
    CASE WHEN json_type(j, '$.coordinates.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (j ->> '$.coordinates.lon')::DOUBLE END AS lon,
    j ->> '$.ingested_at_utc' AS ingested_at_utc,
    CASE WHEN regexp_full_match(datetime_utc,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
        THEN try_cast(regexp_replace(datetime_utc, '^(.{19}(\.\d+)?)$', '\1Z') AS TIMESTAMPTZ)
    END AT TIME ZONE 'UTC' AS event_ts,
    CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN event_ts IS NULL THEN 'bad_time'
        WHEN value IS NULL THEN 'no_value' END AS rejection
FROM documents
