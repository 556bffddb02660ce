-- The id listed last for each code.
WITH pages AS (
    SELECT page_no,
        CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS results
    FROM parameter_pages
), records AS (
    SELECT page_no, unnest(results) AS j, unnest(range(len(results))) AS pos FROM pages
)
SELECT lower(coalesce(nullif(j ->> '$.code', ''), j ->> '$.name')) AS code,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(j ->> '$.id' AS INT) END AS parameter_id
FROM records
WHERE code <> '' AND parameter_id <> 0
QUALIFY row_number() OVER (PARTITION BY code ORDER BY page_no DESC, pos DESC) = 1
