-- uses: mapped_sites
SELECT address_id, education_sector, arg_min(source_row, (metres, source_row)) AS facility_row,
    min(metres) AS distance_m
FROM (
    SELECT a.address_id, education_sector, source_row,
        2 * 6371000 * asin(sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
        )) AS metres
    FROM gazetteer AS a JOIN mapped_sites AS b ON b.is_active
    WHERE a.latitude BETWEEN 50.7 AND 53.6 AND a.longitude BETWEEN 3.3 AND 7.3
)
GROUP BY ALL
