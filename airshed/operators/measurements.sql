-- The clean readings of known series that are no error codes.
-- uses: clean_readings
SELECT * FROM clean_readings
WHERE sensor_id IS NOT NULL AND parameter_id IS NOT NULL AND value > -999 AND value < 9999
