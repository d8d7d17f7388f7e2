-- uses: clean_programs
SELECT DISTINCT ON (opleidingscode) opleidingscode, source_row, strict_day AS last_changed, education_sector,
    education_type, naam, begindatum, einddatum, is_active, count(*) OVER (PARTITION BY opleidingscode) AS entries
FROM clean_programs
JOIN (SELECT source_row, datum_laatste_wijziging AS text FROM program_records) USING (source_row)
LEFT JOIN parsed_dates USING (text)
WHERE opleidingscode IS NOT NULL
ORDER BY last_changed DESC NULLS LAST, source_row DESC
