-- uses: build_locations, standard_forms
SELECT standard_address, postcode_vest AS postcode,
    string_agg(DISTINCT education_sector, ',' ORDER BY education_sector) AS sectors,
    count(DISTINCT education_sector)::INT AS sector_count, count(*) AS locations
FROM build_locations JOIN standard_forms ON text = full_address
WHERE is_active AND standard_address <> '' AND postcode_vest <> ''
GROUP BY standard_address, postcode_vest
HAVING sector_count > 1
