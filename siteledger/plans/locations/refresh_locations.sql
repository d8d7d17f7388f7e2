-- uses: refreshed_records
SELECT education_sector, full_address, postcode_cleaned, source_row, update_id, nr_administratie, code_soort,
    naam_volledig, opened_on AS dt_in_bedrijf, closed_on AS dt_uit_bedrijf,
    if(is_active, 'Active', 'Historical') AS temporal_status, location_change
FROM refreshed_records
