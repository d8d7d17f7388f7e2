-- uses: standard_forms
WITH lines AS (
    SELECT sector, standard_address, count(*) OVER (PARTITION BY sector) AS sector_rows
    FROM stored_geocodes LEFT JOIN standard_forms ON text = full_address
)
SELECT sector, token, count(*) AS token_rows, sector_rows
FROM (SELECT *, unnest(list_distinct(string_split(standard_address, ' '))) AS token FROM lines)
WHERE token <> ''
GROUP BY ALL
HAVING token_rows * 100 >= sector_rows
