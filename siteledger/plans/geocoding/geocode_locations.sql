-- uses: geocoded_locations
SELECT source_row, education_sector, geocode_query, latitude, longitude FROM geocoded_locations
