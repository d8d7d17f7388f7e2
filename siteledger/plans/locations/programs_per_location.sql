-- uses: build_locations, clean_programs
WITH cells AS (
    SELECT education_sector, unnest(generate_series(2012, 2022))::INT AS calendar_year
    FROM (SELECT unnest(['primary', 'secondary', 'vocational', 'higher']) AS education_sector)
), counts AS (
    SELECT *,
        (
            SELECT count(DISTINCT opleidingscode) FROM clean_programs
            WHERE education_sector = cells.education_sector AND year(begindatum) <= calendar_year
                AND coalesce(year(einddatum) > calendar_year, true)
        ) AS programs,
        (
            SELECT count(*) FROM build_locations
            WHERE education_sector = cells.education_sector AND year(dt_in_bedrijf) <= calendar_year
                AND coalesce(year(dt_uit_bedrijf) > calendar_year, true)
        ) AS locations
    FROM cells
)
SELECT *, programs / nullif(locations, 0) AS programs_per_location FROM counts
