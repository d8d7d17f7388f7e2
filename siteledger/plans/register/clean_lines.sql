-- uses: parsed_lines
SELECT source_row, update_id, issued_at, change_kind, nr_administratie, code_functie, code_soort,
    coalesce(register_sector, '') AS education_sector, coalesce(institution_type, '') AS institution_type,
    naam_volledig, full_address, postcode AS postcode_vest, naam_plaats_vest, provincie_vest,
    opened_on AS dt_in_bedrijf, closed_on AS dt_uit_bedrijf, is_active, code_stand_record
FROM parsed_lines
