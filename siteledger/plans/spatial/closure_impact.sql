-- uses: site_distances
SELECT source_row, education_sector, closed_on, count(*) FILTER (counts) AS alternatives,
    min(metres) FILTER (counts) AS nearest_m
FROM (
    SELECT closed.source_row, closed.education_sector, closed.dt_uit_bedrijf AS closed_on, metres,
        site <> neighbour AND metres <= 1000 AND other.education_sector = closed.education_sector
            AND other.dt_in_bedrijf <= closed_on AND coalesce(other.dt_uit_bedrijf > closed_on, true) AS counts
    FROM mapped_sites AS closed
    JOIN site_distances ON site = closed.source_row
    JOIN mapped_sites AS other ON neighbour = other.source_row
)
WHERE year(closed_on) BETWEEN 2012 AND 2022
GROUP BY ALL
