-- uses: parsed_lines, address_points
SELECT update_id, location_sector AS education_sector,
    concat(full_address, ', ', postcode, ', ', naam_plaats_vest, ', ', provincie_vest, ', Netherlands')
        AS geocode_query,
    latitude, longitude
FROM parsed_lines
JOIN standard_forms ON text = full_address
LEFT JOIN address_points USING (postcode, standard_address)
WHERE change_kind <> 'delete' AND location_sector <> 'primary'
