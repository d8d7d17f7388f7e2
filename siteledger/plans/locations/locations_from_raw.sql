-- uses: parsed_records
SELECT DISTINCT ON (education_sector, full_address, postcode_cleaned) *
FROM (
    SELECT source_row, location_sector AS education_sector,
        concat(naam_straat_vest, ' ', nr_huis_vest, ' ', nr_huis_toev_vest)
            .regexp_replace('^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS full_address,
        replace(lower(coalesce(postcode_vest, '')), ' ', '') AS postcode_cleaned,
        nr_administratie, code_soort, mixed_opened_on AS dt_in_bedrijf, mixed_closed_on AS dt_uit_bedrijf,
        CASE WHEN mixed_closed_on <= DATE '2025-01-21' THEN 'Historical' ELSE 'Active' END AS temporal_status
    FROM parsed_records
    WHERE code_role IS NOT NULL
)
ORDER BY dt_in_bedrijf DESC NULLS LAST, dt_uit_bedrijf NULLS LAST, source_row
