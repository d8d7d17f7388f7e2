-- uses: location_records
SELECT DISTINCT ON (education_sector, full_address, postcode_cleaned) *
FROM location_records
ORDER BY dt_in_bedrijf DESC NULLS LAST, dt_uit_bedrijf NULLS LAST, source_row
