-- uses: location_records
SELECT education_sector, sum(n)::BIGINT AS records, count(*) AS locations, records - locations AS removed,
    sum(if(n > 1, n, 0))::BIGINT AS records_sharing, max(n) AS largest_group
FROM (SELECT education_sector, full_address, postcode_cleaned, count(*) AS n FROM location_records GROUP BY ALL)
GROUP BY education_sector
