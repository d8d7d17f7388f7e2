-- uses: build_locations, refresh_locations
SELECT education_sector, full_address, postcode_cleaned, nr_administratie, code_soort, dt_in_bedrijf,
    dt_uit_bedrijf, temporal_status
FROM (
    FROM build_locations WHERE education_sector <> 'higher'
    UNION ALL BY NAME FROM refresh_locations WHERE education_sector = 'higher'
)
