-- Every short text of the register and its updates, without outer white space.
SELECT text, regexp_replace(text, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS stripped
FROM (
    SELECT DISTINCT unnest([
        nr_administratie, code_soort, naam_straat_vest, nr_huis_vest, nr_huis_toev_vest, postcode_vest,
        naam_plaats_vest, provincie_vest
    ]) AS text
    FROM (FROM register_records UNION ALL BY NAME FROM register_updates)
)
