-- uses: build_locations
SELECT education_sector, count(*) FILTER (full_address <> '  ') AS complete,
    count(*) FILTER (full_address = '  ') AS incomplete, count(*) FILTER (postcode_cleaned = '') AS without_postcode
FROM build_locations
GROUP BY ALL
