-- The first valid message of each reading in the raw topic.
-- uses: parsed_messages
SELECT * FROM parsed_messages
WHERE rejection IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY sensor_id, event_ts, parameter_id ORDER BY broker_ts, msg_id)
