-- The rejected messages.
-- uses: parsed_messages
SELECT msg_id, broker_ts, rejection AS reason, octet_length(payload)::INT AS payload_bytes
FROM parsed_messages
WHERE rejection IS NOT NULL
