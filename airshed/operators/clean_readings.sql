-- The first valid copy of each reading in the archive.
-- uses: valid_copies
SELECT * FROM valid_copies
QUALIFY row_number() OVER (PARTITION BY sensor_id, event_ts, parameter_id ORDER BY reading_id) = 1
