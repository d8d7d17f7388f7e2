-- uses: parsed_records, stripped_texts
SELECT * FROM (
    SELECT source_row, unnest([
        CASE WHEN coalesce(stripped, '') = '' THEN 'missing_id' END,
        CASE WHEN code_role IS NULL THEN 'unknown_code' END,
        CASE WHEN coalesce(code_functie, '') NOT IN ('U', 'D', 'B', 'O', 'S') THEN 'unknown_function' END,
        CASE WHEN full_address = '  ' THEN 'blank_address' END,
        CASE WHEN NOT regexp_full_match(postcode, '[0-9]{4}[A-Z]{2}') THEN 'bad_postcode' END,
        CASE WHEN opened_on IS NULL THEN 'no_start' END,
        CASE WHEN dt_uit_bedrijf <> '31-12-9999' AND closed_on IS NULL THEN 'bad_end' END,
        CASE WHEN closed_on < opened_on THEN 'end_before_start' END
    ]) AS broken_rule, nr_administratie
    FROM parsed_records LEFT JOIN stripped_texts ON text = nr_administratie
)
WHERE broken_rule IS NOT NULL
