-- uses: stripped_texts
SELECT field_name, count(*) AS records,
    count(*) FILTER (field.text IS NULL) AS null_count,
    count(*) FILTER (stripped = '' OR field.text = '') AS blank_count
FROM (
    SELECT unnest(['nr_administratie', 'code_soort', 'postcode_vest']) AS field_name,
        unnest([nr_administratie, code_soort, coalesce(postcode_vest, '')]) AS text
    FROM register_records
) AS field
LEFT JOIN stripped_texts USING (text)
GROUP BY ALL
