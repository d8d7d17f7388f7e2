-- Every address, town and province of the inputs, with its standard form.
-- uses: parsed_lines
SELECT text,
    lower(text)
        .regexp_replace('[\s\v\x{85}\p{Z}]+', ' ', 'g')
        .regexp_replace('straat|str\.|str', 'straat', 'g')
        .regexp_replace('nummer|nr\.|nr', 'nr', 'g')
        .regexp_replace('[^\p{L}\p{N}_ ]', '', 'g')
        .regexp_replace('^ +| +$', '', 'g') AS standard_address
FROM (
    SELECT unnest([full_address, naam_plaats_vest, provincie_vest]) AS text FROM parsed_lines
    UNION SELECT coalesce(full_address, '') FROM stored_geocodes
    UNION SELECT unnest([coalesce(address, ''), city, province]) FROM gazetteer
)
