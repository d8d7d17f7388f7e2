-- uses: parsed_lines, standard_forms
SELECT parsed_lines.*, standard_address
FROM parsed_lines JOIN standard_forms ON text = full_address
WHERE source_row IS NOT NULL
