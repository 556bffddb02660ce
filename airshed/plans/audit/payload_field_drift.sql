-- The unknown, absent and mistyped top-level fields of the raw events, per hour of arrival.
WITH texts AS (
    SELECT msg_id, date_trunc('hour', broker_ts AT TIME ZONE 'UTC') AS hour_start,
        try(decode(payload)) AS text
    FROM raw_messages
), documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS j,
        ['source', 'sensor_id', 'location_id', 'parameter', 'value', 'datetime_utc',
            'datetime_local', 'coordinates', 'ingested_at_utc'] AS expected
    FROM texts
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(j) || expected)) AS field
    FROM documents
    WHERE json_type(j) = 'OBJECT'
), findings AS (
    SELECT *, CASE
        WHEN NOT list_contains(expected, field) THEN 'unknown'
        WHEN json_type(j, '/' || field) IS NULL THEN 'absent'
        WHEN field IN ('sensor_id', 'location_id')
                AND json_type(j, '/' || field) NOT IN ('NULL', 'BIGINT', 'UBIGINT')
            OR field = 'value'
                AND json_type(j, '/value') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
            OR field IN ('parameter', 'coordinates')
                AND json_type(j, '/' || field) NOT IN ('NULL', 'OBJECT')
        THEN 'mistyped' END AS problem
    FROM fields
)
SELECT hour_start, field, problem, count(*) AS messages, min(msg_id) AS first_msg_id
FROM findings
WHERE problem IS NOT NULL
GROUP BY ALL
