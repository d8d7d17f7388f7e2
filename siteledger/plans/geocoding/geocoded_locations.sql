-- uses: build_locations, address_points
SELECT build_locations.*, form.standard_address, address_id, latitude, longitude,
    concat(full_address, ', ', postcode_vest, ', ', naam_plaats_vest, ', ', provincie_vest, ', Netherlands')
        AS geocode_query
FROM build_locations
JOIN standard_forms AS form ON text = full_address
LEFT JOIN address_points AS point ON postcode = postcode_vest AND point.standard_address = form.standard_address
WHERE education_sector <> 'primary'
