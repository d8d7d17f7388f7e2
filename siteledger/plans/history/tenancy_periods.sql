-- uses: parsed_records
SELECT *, coalesce(closed_on, DATE '9999-12-31') AS held_until
FROM (
    SELECT DISTINCT ON (standard_address, postcode, nr_administratie)
        standard_address, postcode, nr_administratie, opened_on, closed_on
    FROM parsed_records
    WHERE standard_address <> '' AND postcode <> '' AND nr_administratie IS NOT NULL
    ORDER BY source_row DESC
)
WHERE opened_on < held_until
