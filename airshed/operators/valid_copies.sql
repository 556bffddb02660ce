-- The rows of the archive that have a value and a readable time, repeats included.
SELECT reading_id, source, sensor_id, location_id, parameter.id AS parameter_id,
    parameter.name AS parameter_name, parameter.units AS units,
    parameter.display_name AS display_name, value, datetime_utc, datetime_local,
    coordinates.lat AS lat, coordinates.lon AS lon, ingested_at_utc,
    broker_ts AT TIME ZONE 'UTC' AS broker_ts,
    CASE WHEN regexp_full_match(datetime_utc,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
        THEN try_cast(regexp_replace(datetime_utc, '^(.{19}(\.\d+)?)$', '\1Z') AS TIMESTAMPTZ)
    END AT TIME ZONE 'UTC' AS event_ts,
    CASE WHEN regexp_full_match(datetime_local,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
        THEN try_cast(regexp_replace(datetime_local, '^(.{19}(\.\d+)?)$', '\1Z') AS TIMESTAMPTZ)
    END AT TIME ZONE 'UTC' IS NOT NULL AS has_local_time
FROM readings
WHERE value IS NOT NULL AND event_ts IS NOT NULL
