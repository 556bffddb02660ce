-- Each location with all that steps of at most 250 m lead to.
-- uses: location_distances
WITH RECURSIVE links AS (
    SELECT a, b FROM location_distances WHERE distance_m <= 250 AND NOT at_placeholder
), reach (origin, member) AS (
    SELECT location_id, location_id FROM current_locations
    UNION
    SELECT origin, b FROM reach JOIN links ON a = member
)
SELECT origin AS location_id, min(member) AS site_id, count(*) AS site_size,
    coalesce(bool_or(is_monitor), false) AS has_monitor
FROM reach JOIN current_locations ON location_id = member
GROUP BY origin
