-- uses: geocode_locations
WITH kept AS (
    SELECT DISTINCT ON (sector, full_address) * FROM stored_geocodes WHERE full_address IS NOT NULL
    ORDER BY source_row DESC
), wanted AS (
    SELECT DISTINCT ON (sector, full_address) education_sector AS sector, geocode_query AS full_address,
        source_row, latitude, longitude
    FROM geocode_locations ORDER BY source_row
), paired AS (
    SELECT sector, full_address, kept, wanted,
        CASE
            WHEN kept.source_row IS NULL THEN 'new'
            WHEN wanted.source_row IS NOT NULL AND kept.latitude IS NULL THEN 'retried'
            ELSE 'stored'
        END AS origin
    FROM kept FULL JOIN wanted USING (sector, full_address)
)
SELECT sector, full_address, if(origin = 'stored', kept.latitude, wanted.latitude) AS latitude,
    if(origin = 'stored', kept.longitude, wanted.longitude) AS longitude, origin
FROM paired
