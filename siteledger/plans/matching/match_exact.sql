-- uses: build_locations, geocode_lookup
SELECT source_row, education_sector, form.standard_address, lookup_row IS NOT NULL AS matched, lookup_row,
    latitude, longitude
FROM build_locations
JOIN standard_forms AS form ON text = full_address
LEFT JOIN geocode_lookup AS entry ON sector = education_sector AND entry.standard_address = form.standard_address
WHERE education_sector <> 'primary'
