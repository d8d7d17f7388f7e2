-- uses: build_locations
SELECT education_sector, count(*) AS locations, count(tenths) AS with_years, round(avg(tenths)) / 10 + 0.0 AS mean_years
FROM (
    SELECT education_sector,
        round((coalesce(dt_uit_bedrijf, DATE '2025-01-21') - dt_in_bedrijf) / 36.525)::BIGINT AS tenths
    FROM build_locations
)
GROUP BY ALL
