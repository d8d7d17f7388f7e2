-- uses: standard_forms
SELECT sector, standard_address, min(source_row) AS lookup_row, last(latitude ORDER BY source_row) AS latitude,
    last(longitude ORDER BY source_row) AS longitude, count(*) AS line_count
FROM stored_geocodes JOIN standard_forms ON text = full_address
WHERE standard_address <> ''
GROUP BY ALL
