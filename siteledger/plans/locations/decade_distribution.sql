-- uses: build_locations
SELECT *, row_number() OVER (PARTITION BY education_sector ORDER BY decade_opened)::INT AS decade_rank
FROM (
    SELECT education_sector, year(dt_in_bedrijf) // 10 * 10 || 's' AS decade_opened, count(*) AS locations
    FROM build_locations WHERE dt_in_bedrijf IS NOT NULL GROUP BY ALL
)
