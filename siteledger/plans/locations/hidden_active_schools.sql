-- uses: build_locations
SELECT kept.source_row, education_sector, full_address, postcode_cleaned,
    count(DISTINCT lost.nr_administratie) AS hidden_institutions, min(lost.source_row) AS first_hidden_row
FROM build_locations AS kept
JOIN location_records AS lost USING (education_sector, full_address, postcode_cleaned)
WHERE NOT kept.is_active AND lost.is_active AND lost.nr_administratie IS NOT NULL
    AND lost.nr_administratie IS DISTINCT FROM kept.nr_administratie
GROUP BY ALL
