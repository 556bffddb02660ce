-- The distinct codes that each scope asks for, with their ids where known.
-- uses: parameter_catalog
WITH asked AS (
    SELECT DISTINCT scope_id, lower(trim(unnest(string_split(parameter_codes, ',')))) AS code
    FROM poll_scopes
)
SELECT scope_id, code, parameter_id
FROM asked LEFT JOIN parameter_catalog USING (code)
WHERE code <> ''
