-- The record that stands for each location after all updates.
-- uses: record_versions, updated_versions
WITH chosen AS (
    SELECT DISTINCT ON (is_updated, location_sector, full_address, lower(postcode))
        location_sector AS education_sector, lower(postcode) AS postcode_cleaned, *
    FROM (
        SELECT false AS is_updated, * FROM record_versions
        UNION ALL BY NAME SELECT true AS is_updated, * FROM updated_versions
    )
    WHERE code_role IS NOT NULL
    ORDER BY opened_on DESC NULLS LAST, closed_on NULLS LAST, source_row NULLS LAST, update_id
)
SELECT latest.*,
    CASE
        WHEN earlier.source_row IS NULL THEN 'added'
        WHEN earlier.source_row = latest.source_row THEN 'kept'
        ELSE 'replaced'
    END AS location_change
FROM (FROM chosen WHERE is_updated) AS latest
LEFT JOIN (FROM chosen WHERE NOT is_updated) AS earlier USING (education_sector, full_address, postcode_cleaned)
