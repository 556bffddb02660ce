-- The locations whose coordinates are in range.
-- uses: current_locations
SELECT * FROM current_locations
WHERE isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180
