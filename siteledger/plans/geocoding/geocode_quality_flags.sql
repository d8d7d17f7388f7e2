-- uses: standard_forms
WITH lines AS (
    SELECT source_row, latitude, longitude,
        nullif(regexp_extract(' ' || standard_address || ' ', ' ([0-9]{4}[a-z]{2}) ', 1), '') AS postcode
    FROM stored_geocodes JOIN standard_forms ON text = coalesce(full_address, '')
), flagged AS (
    SELECT *,
        CASE
            WHEN latitude IS NULL OR longitude IS NULL THEN 'failed'
            WHEN longitude BETWEEN 50.7 AND 53.6 AND latitude BETWEEN 3.3 AND 7.3 THEN 'swapped'
            WHEN NOT (latitude BETWEEN 50.7 AND 53.6 AND longitude BETWEEN 3.3 AND 7.3) THEN 'outside'
            WHEN count(DISTINCT postcode) OVER (PARTITION BY latitude, longitude) >= 3 THEN 'fallback'
        END AS flag
    FROM lines
), centres AS (
    SELECT postcode, median(latitude) AS north, median(longitude) AS east
    FROM flagged WHERE flag IS NULL GROUP BY postcode HAVING count(*) >= 3
)
SELECT source_row, postcode,
    CASE
        WHEN flag IS NOT NULL THEN flag
        WHEN 2 * 6371000 * asin(sqrt(
            sin(radians(north - latitude) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(north)) * sin(radians(east - longitude) / 2) ** 2
        )) > 2000 THEN 'stray'
        ELSE 'ok'
    END AS quality
FROM flagged LEFT JOIN centres USING (postcode)
