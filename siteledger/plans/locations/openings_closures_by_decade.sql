-- uses: dated_locations
WITH events AS (
    SELECT code_soort, year(dt_in_bedrijf) // 10 * 10 AS opening, year(dt_uit_bedrijf) // 10 * 10 AS closing
    FROM dated_locations
), decades AS (
    SELECT code_soort, unnest(generate_series(min(opening), max(coalesce(closing, opening)), 10))::INT AS decade
    FROM events GROUP BY code_soort
)
SELECT code_soort, decade, count(*) FILTER (opening = decade) AS opened, count(*) FILTER (closing = decade) AS closed,
    count(*) FILTER (opening <= decade) - count(*) FILTER (closing <= decade) AS remaining
FROM decades JOIN events USING (code_soort)
GROUP BY ALL
