-- uses: geocoded_locations
SELECT education_sector, count(latitude) AS succeeded, count(*) FILTER (latitude IS NULL) AS failed,
    count(*) FILTER (postcode_vest = '' OR standard_address = '') AS unusable_address,
    count(*) FILTER (postcode_vest <> '' AND standard_address <> '' AND address_id IS NULL) AS not_found,
    count(*) FILTER (address_id IS NOT NULL AND latitude IS NULL) AS no_coordinates
FROM geocoded_locations
GROUP BY ALL
