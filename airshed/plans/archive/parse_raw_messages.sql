-- Every raw message in typed columns.
-- uses: parsed_messages
SELECT * EXCLUDE (payload, rejection) FROM parsed_messages
