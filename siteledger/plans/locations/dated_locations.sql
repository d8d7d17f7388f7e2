-- uses: build_locations
FROM build_locations WHERE coalesce(dt_uit_bedrijf, dt_in_bedrijf) >= dt_in_bedrijf
