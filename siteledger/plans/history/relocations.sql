-- uses: address_history, address_points
WITH located AS (FROM address_history JOIN address_points USING (standard_address, postcode))
SELECT b.nr_administratie, b.valid_from AS moved_on, a.address_id AS from_address_id, b.address_id AS to_address_id,
    a.province AS from_province, b.province AS to_province,
    CASE WHEN greatest(abs(a.latitude), abs(b.latitude)) <= 90 AND greatest(abs(a.longitude), abs(b.longitude)) <= 180
        THEN 2 * 6371000 * asin(sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
        ))
    END AS distance_m
FROM located AS a JOIN located AS b ON a.nr_administratie = b.nr_administratie AND a.stay_no + 1 = b.stay_no
