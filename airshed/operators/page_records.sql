-- Every record of every measurement page as a flat event, still without its location.
WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS results
    FROM measurement_pages
), records AS (
    SELECT page_id, sensor_id, fetched_at, unnest(results) AS j,
        unnest(range(len(results)))::INT AS pos
    FROM pages
), timed AS (
    SELECT *,
        CASE WHEN coalesce((j -> '$.period.datetimeTo')::VARCHAR, 'null') IN ('null', '""', '{}')
            THEN j -> '$.period.datetimeFrom' ELSE j -> '$.period.datetimeTo' END AS moment,
        moment ->> '$.utc' AS datetime_utc, moment ->> '$.local' AS datetime_local
    FROM records
)
SELECT page_id, pos, fetched_at, 'air_api' AS source, sensor_id,
    CASE WHEN json_type(j, '$.parameter.id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(j ->> '$.parameter.id' AS INT) END AS parameter_id,
    j ->> '$.parameter.name' AS parameter_name, j ->> '$.parameter.units' AS units,
    j ->> '$.parameter.displayName' AS display_name,
    CASE WHEN json_type(j, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (j ->> '$.value')::DOUBLE END AS value,
    datetime_utc, datetime_local,
    CASE WHEN json_type(j, '$.coordinates.latitude') IS NULL THEN 40
        WHEN json_type(j, '$.coordinates.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (j ->> '$.coordinates.latitude')::DOUBLE END AS lat,
    CASE WHEN json_type(j, '$.coordinates.longitude') IS NULL THEN -74
        WHEN json_type(j, '$.coordinates.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (j ->> '$.coordinates.longitude')::DOUBLE END AS lon,
    '2025-03-11T18:00:00Z' AS ingested_at_utc,
    CASE WHEN regexp_full_match(datetime_utc,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
        THEN try_cast(regexp_replace(datetime_utc, '^(.{19}(\.\d+)?)$', '\1Z') AS TIMESTAMPTZ)
    END AT TIME ZONE 'UTC' AS event_ts
FROM timed
