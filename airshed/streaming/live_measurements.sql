-- The first arrivals of known series that are no error codes.
-- uses: first_arrivals
SELECT * FROM first_arrivals
WHERE sensor_id IS NOT NULL AND parameter_id IS NOT NULL AND value > -999 AND value < 9999
