-- uses: parsed_records, stripped_texts
WITH places AS (
    SELECT source_row, postcode,
        CASE WHEN t.stripped <> '' THEN naam_plaats_vest END AS town,
        CASE WHEN p.stripped <> '' THEN provincie_vest END AS province
    FROM parsed_records
    LEFT JOIN stripped_texts AS t ON t.text = naam_plaats_vest
    LEFT JOIN stripped_texts AS p ON p.text = provincie_vest
), towns AS (
    SELECT DISTINCT ON (postcode) postcode, town AS usual_town
    FROM places WHERE postcode <> '' AND town IS NOT NULL
    GROUP BY postcode, town ORDER BY count(*) DESC, town
), provinces AS (
    SELECT DISTINCT ON (postcode) postcode, province AS usual_province
    FROM places WHERE postcode <> '' AND province IS NOT NULL
    GROUP BY postcode, province ORDER BY count(*) DESC, province
)
SELECT source_row, postcode,
    coalesce(town, usual_town) AS naam_plaats_vest, coalesce(province, usual_province) AS provincie_vest,
    town IS NULL AND usual_town IS NOT NULL AS town_filled,
    province IS NULL AND usual_province IS NOT NULL AS province_filled
FROM places LEFT JOIN towns USING (postcode) LEFT JOIN provinces USING (postcode)
WHERE town IS NULL OR province IS NULL
