-- What the export returns beside the coordinates.
-- uses: build_locations
SELECT source_row, education_sector, nr_administratie, code_functie, code_soort, naam_volledig, full_address,
    postcode_vest, naam_plaats_vest, provincie_vest,
    if(is_active, 'Active', 'Closed') AS location_status,
    facility_label AS facility_type,
    round((coalesce(dt_uit_bedrijf, DATE '2025-01-21') - dt_in_bedrijf) / 365.25, 1) + 0.0 AS years_of_operation,
    year(dt_in_bedrijf) // 10 * 10 || 's' AS decade_opened,
    year(dt_uit_bedrijf) // 10 * 10 || 's' AS decade_closed,
    dt_in_bedrijf || ' to ' || coalesce(dt_uit_bedrijf::VARCHAR, 'Present') AS operation_period,
    dt_in_bedrijf, dt_uit_bedrijf
FROM build_locations JOIN type_codes USING (code_soort)
