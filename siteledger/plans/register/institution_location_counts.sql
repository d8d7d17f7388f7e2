SELECT location_sector AS education_sector, code_soort AS location_code,
    (SELECT count(*) FROM register_records WHERE code_soort = branch.code_soort) AS location_records,
    (
        SELECT count(*) FROM register_records JOIN type_codes USING (code_soort)
        WHERE code_role = 'institution' AND location_sector = branch.location_sector
    ) AS institution_records
FROM type_codes AS branch
WHERE code_role = 'location'
