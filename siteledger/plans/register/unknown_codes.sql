SELECT code_soort, count(*) AS records, min(source_row) AS first_source_row
FROM register_records ANTI JOIN type_codes USING (code_soort)
GROUP BY ALL
