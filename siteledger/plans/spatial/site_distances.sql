-- The distances between sites, each with itself too, as far as they can be within a kilometre.
-- uses: mapped_sites
SELECT a.source_row AS site, b.source_row AS neighbour,
    2 * 6371000 * asin(sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
    )) AS metres
FROM mapped_sites AS a JOIN mapped_sites AS b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
