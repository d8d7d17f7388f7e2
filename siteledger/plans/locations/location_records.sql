-- uses: clean_register
SELECT clean_register.* REPLACE (location_sector AS education_sector), lower(postcode_vest) AS postcode_cleaned,
    code_soort AS location_type, code_functie AS function_type,
    if(is_active, 'Active', 'Historical') AS temporal_status
FROM clean_register JOIN type_codes USING (code_soort)
