-- The locations that each scope selects, by comparing every scope with every location.
-- uses: scope_parameter_codes, placed_locations
WITH scopes AS (
    SELECT scope_id, coalesce(bbox, '') <> '' AS has_box, coalesce(radius_m, 15000) AS radius,
        CASE WHEN regexp_full_match(bbox || ',', '( *[+-]?(\d+\.?\d*|\.\d+) *,){4}')
            THEN string_split(bbox, ',')::DOUBLE[] END AS box,
        CASE WHEN regexp_full_match(centre || ',', '( *[+-]?(\d+\.?\d*|\.\d+) *,){2}')
            THEN string_split(centre, ',')::DOUBLE[] END AS c,
        (SELECT list(parameter_id) FROM scope_parameter_codes k
            WHERE k.scope_id = s.scope_id AND parameter_id IS NOT NULL) AS ids
    FROM poll_scopes s
)
SELECT scope_id, location_id
FROM scopes, placed_locations
WHERE (ids IS NULL OR list_has_any(parameter_ids, ids)) AND CASE
    WHEN has_box THEN lon BETWEEN box[1] AND box[3] AND lat BETWEEN box[2] AND box[4]
    WHEN abs(c[1]) <= 90 AND abs(c[2]) <= 180
    THEN 2 * 6371008.8 * asin(sqrt(least(1, sin(radians(lat - c[1]) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(c[1])) * sin(radians(lon - c[2]) / 2) ^ 2))) <= radius
    END
