-- uses: parsed_records
SELECT DISTINCT ON (nr_administratie, record_begin) *
FROM parsed_records
WHERE nr_administratie IS NOT NULL AND record_begin IS NOT NULL
ORDER BY source_row DESC
