-- uses: geocoded_locations
WITH places AS (
    SELECT place.*, nullif(town.standard_address, '') AS town, nullif(region.standard_address, '') AS region,
        regexp_replace(form.standard_address, ' [0-9].*', '') AS street,
        regexp_extract(form.standard_address, ' ([0-9]+)', 1).nullif('')::HUGEINT AS number
    FROM (
        SELECT source_row, education_sector, full_address AS address, nullif(postcode_vest, '') AS postcode,
            naam_plaats_vest AS city, provincie_vest AS province, latitude, longitude
        FROM geocoded_locations WHERE latitude IS NULL OR longitude IS NULL
        UNION ALL
        SELECT NULL, NULL, address, postcode, city, province, latitude, longitude
        FROM gazetteer WHERE latitude BETWEEN 50.7 AND 53.6 AND longitude BETWEEN 3.3 AND 7.3
    ) AS place
    LEFT JOIN standard_forms AS form ON form.text = address
    LEFT JOIN standard_forms AS town ON town.text = city
    LEFT JOIN standard_forms AS region ON region.text = province
), means AS (
    SELECT postcode, street, number, town, region, avg(latitude) AS latitude, avg(longitude) AS longitude,
        CASE WHEN grouping(number) = 0 THEN 'house' WHEN grouping(town) = 0 THEN 'town' ELSE 'postcode' END AS area
    FROM places WHERE source_row IS NULL
    GROUP BY GROUPING SETS ((postcode, street, number), (postcode), (town, region))
), houses AS (
    FROM means WHERE area = 'house' AND number IS NOT NULL
), offers AS (
    SELECT source_row, education_sector, below, above, near, wide,
        if(above.number = below.number, 0, (place.number - below.number) / (above.number - below.number)) AS share
    FROM (FROM places WHERE source_row IS NOT NULL) AS place
    ASOF LEFT JOIN houses AS below
        ON below.postcode = place.postcode AND below.street = place.street AND place.number >= below.number
    ASOF LEFT JOIN houses AS above
        ON above.postcode = place.postcode AND above.street = place.street AND place.number <= above.number
    LEFT JOIN means AS near ON near.area = 'postcode' AND near.postcode = place.postcode
    LEFT JOIN means AS wide ON wide.area = 'town' AND wide.town = place.town AND wide.region = place.region
)
SELECT source_row, education_sector,
    CASE
        WHEN share IS NOT NULL THEN 'street'
        ELSE coalesce(near.area, wide.area, 'none')
    END AS placed_by,
    coalesce(below.latitude + share * (above.latitude - below.latitude), near.latitude, wide.latitude) AS latitude,
    coalesce(below.longitude + share * (above.longitude - below.longitude), near.longitude, wide.longitude) AS longitude
FROM offers
