-- The believable fine-particle readings with a known location.
-- uses: measurements
SELECT * FROM measurements
WHERE location_id IS NOT NULL AND parameter_id = 1 AND value BETWEEN 0 AND 1000
