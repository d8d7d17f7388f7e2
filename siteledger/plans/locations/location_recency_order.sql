-- uses: build_locations
SELECT source_row, education_sector,
    row_number() OVER (
        PARTITION BY education_sector ORDER BY dt_in_bedrijf DESC NULLS LAST, dt_uit_bedrijf NULLS LAST, source_row
    ) AS recency_rank,
    dt_in_bedrijf, dt_uit_bedrijf
FROM build_locations
