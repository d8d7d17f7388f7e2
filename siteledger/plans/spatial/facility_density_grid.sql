-- uses: mapped_sites
SELECT education_sector, floor(latitude * 128)::INT AS cell_row, floor(longitude * 64)::INT AS cell_column,
    count(*) FILTER (is_active) AS active, count(*) FILTER (NOT is_active) AS historical,
    avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM mapped_sites
GROUP BY ALL
