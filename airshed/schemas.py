"""Schemas for API responses, topic messages and stored tables, as DDL strings."""

# One element of the results array in a page of the parameter catalog.
API_PARAMETER_SCHEMA = "id INT, code STRING, name STRING"

# One element of the results array in a page of the location catalog.
API_LOCATION_SCHEMA = """
    id BIGINT, name STRING, country STRUCT<code: STRING>, provider STRUCT<name: STRING>,
    isMonitor BOOLEAN, coordinates STRUCT<latitude: DOUBLE, longitude: DOUBLE>,
    sensors ARRAY<STRUCT<parameter: STRUCT<id: INT>>>, parameterIds ARRAY<INT>
"""

# One element of the results array in a page of a location's sensors.
API_SENSOR_SCHEMA = "id BIGINT, name STRING"

# One element of the results array in a page of measurements.
API_MEASUREMENT_SCHEMA = """
    value DOUBLE,
    parameter STRUCT<id: INT, name: STRING, units: STRING, displayName: STRING>,
    period STRUCT<
        datetimeFrom: STRUCT<utc: STRING, local: STRING>,
        datetimeTo: STRUCT<utc: STRING, local: STRING>>,
    coordinates STRUCT<latitude: DOUBLE, longitude: DOUBLE>
"""

# The payload of the raw topic.
RAW_EVENT_TYPES = {
    "source": "STRING",
    "sensor_id": "BIGINT",
    "location_id": "BIGINT",
    "parameter": "STRUCT<id: INT, name: STRING, units: STRING, display_name: STRING>",
    "value": "DOUBLE",
    "datetime_utc": "STRING",
    "datetime_local": "STRING",
    "coordinates": "STRUCT<lat: DOUBLE, lon: DOUBLE>",
    "ingested_at_utc": "STRING",
}
RAW_EVENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RAW_EVENT_TYPES.items()
)

# The payload of the clean topic.
CLEAN_RECORD_SCHEMA = f"{RAW_EVENT_SCHEMA}, parameter_id INT, event_ts STRING"

# The payload of the revision topic.
WINDOW_RECORD_SCHEMA = """
    sensor_id BIGINT, parameter_name STRING, units STRING, location_id BIGINT,
    window_start_utc STRING, window_end_utc STRING, avg_value DOUBLE, count BIGINT
"""

# The message envelope for all topics. Arrival order is (broker_ts, msg_id, msg_part), where
# msg_part distinguishes messages with the same msg_id. Files may omit msg_part and key.
MESSAGE_SCHEMA = (
    "msg_id BIGINT, msg_part INT, broker_ts TIMESTAMP, key STRING, payload BINARY"
)

DEAD_LETTER_SCHEMA = f"{MESSAGE_SCHEMA}, reason STRING"

CURSOR_SCHEMA = "sensor_id BIGINT, cursor_ts TIMESTAMP"

# A measurement page's record count (null for a failed page) and timestamp range.
PAGE_SPAN_SCHEMA = (
    "page_id BIGINT, records INT, oldest_ts TIMESTAMP, newest_ts TIMESTAMP"
)

SERVING_ITEM_SCHEMA = """
    pk STRING, sk STRING, sensor_id BIGINT, parameter_name STRING, units STRING,
    location_id BIGINT, window_start_utc STRING, window_end_utc STRING,
    avg_value DECIMAL(38,18), count BIGINT
"""

INPUT_TABLE_SCHEMAS = {
    "readings": f"reading_id BIGINT, {RAW_EVENT_SCHEMA}, broker_ts TIMESTAMP",
    "raw_messages": MESSAGE_SCHEMA,
    "fast_clock_messages": MESSAGE_SCHEMA,
    "agg_messages": MESSAGE_SCHEMA,
    "measurement_pages": """
        page_id BIGINT, sensor_id BIGINT, page_no INT, fetched_at TIMESTAMP, body STRING
    """,
    "parameter_pages": "page_no BIGINT, body STRING",
    "location_listings": """
        listing_id BIGINT, location_id BIGINT, name STRING, country STRING, provider STRING,
        is_monitor BOOLEAN, lat DOUBLE, lon DOUBLE, parameter_ids ARRAY<INT>
    """,
    "sensor_listings": "listing_id BIGINT, location_id BIGINT, sensor_id BIGINT, name STRING",
    "sensor_cursors": CURSOR_SCHEMA,
    "poll_scopes": """
        scope_id BIGINT, centre STRING, radius_m INT, bbox STRING, parameter_codes STRING
    """,
    "serving_items": SERVING_ITEM_SCHEMA,
    "sensor_inspections": """
        inspection_id BIGINT, sensor_id BIGINT, inspected_day DATE, faulty BOOLEAN
    """,
}
