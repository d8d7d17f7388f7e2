-- uses: parsed_records
SELECT 'register' AS origin, source_row, standard_address FROM parsed_records
UNION ALL
SELECT 'geocodes', source_row, standard_address
FROM stored_geocodes JOIN standard_forms ON text = coalesce(full_address, '')
