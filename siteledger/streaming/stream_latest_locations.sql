-- uses: parsed_lines
SELECT DISTINCT ON (education_sector, full_address, postcode_cleaned)
    location_sector AS education_sector, full_address, lower(postcode) AS postcode_cleaned, update_id,
    nr_administratie, opened_on AS dt_in_bedrijf, closed_on AS dt_uit_bedrijf,
    if(is_active, 'Active', 'Historical') AS temporal_status,
    max(issued_at) OVER (PARTITION BY location_sector, full_address, lower(postcode)) AS last_issued_at
FROM parsed_lines
WHERE change_kind <> 'delete' AND code_role IS NOT NULL
ORDER BY opened_on DESC NULLS LAST, closed_on NULLS LAST, update_id
