-- The true counts that approx_distinct_addresses estimates.
-- uses: location_records
SELECT CASE grouping(sector, region) WHEN 0 THEN 'province' WHEN 1 THEN 'sector' ELSE 'all' END AS scope,
    coalesce(sector, '') AS education_sector, coalesce(region, '') AS province, count(*) AS records,
    count(DISTINCT [full_address, postcode_cleaned]) AS addresses, count(DISTINCT nr_administratie) AS institutions
FROM (SELECT *, education_sector AS sector, coalesce(provincie_vest, '') AS region FROM location_records)
GROUP BY ROLLUP (sector, region)
