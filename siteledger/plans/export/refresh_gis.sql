-- uses: refreshed_records, address_points
WITH kept AS (
    SELECT DISTINCT ON (sector, full_address) * FROM stored_geocodes ORDER BY source_row DESC
), answered AS (
    SELECT record.*,
        CASE
            WHEN education_sector = 'primary' THEN NULL
            WHEN kept.latitude IS NOT NULL THEN {origin: 'stored', latitude: kept.latitude, longitude: kept.longitude}
            WHEN kept.sector IS NULL THEN {origin: 'new', latitude: point.latitude, longitude: point.longitude}
            ELSE {origin: 'retried', latitude: point.latitude, longitude: point.longitude}
        END AS entry
    FROM refreshed_records AS record
    JOIN standard_forms AS form ON text = record.full_address
    LEFT JOIN address_points AS point
        ON point.postcode = record.postcode AND point.standard_address = form.standard_address
    LEFT JOIN kept ON kept.sector = education_sector AND kept.full_address = concat(
        record.full_address, ', ', record.postcode, ', ', naam_plaats_vest, ', ', provincie_vest, ', Netherlands'
    )
)
SELECT education_sector, full_address, postcode_cleaned, nr_administratie, code_functie, code_soort, naam_volledig,
    postcode AS postcode_vest, naam_plaats_vest, provincie_vest,
    if(is_active, 'Active', 'Closed') AS location_status,
    facility_label AS facility_type,
    round((coalesce(closed_on, DATE '2025-01-21') - opened_on) / 365.25, 1) + 0.0 AS years_of_operation,
    year(opened_on) // 10 * 10 || 's' AS decade_opened,
    year(closed_on) // 10 * 10 || 's' AS decade_closed,
    opened_on || ' to ' || coalesce(closed_on::VARCHAR, 'Present') AS operation_period,
    opened_on AS dt_in_bedrijf, closed_on AS dt_uit_bedrijf, entry.latitude, entry.longitude,
    location_change, entry.origin AS geocode_origin
FROM answered
