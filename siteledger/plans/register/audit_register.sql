-- uses: parsed_records
WITH sector_codes AS (
    SELECT register_sector AS sector, code_soort FROM type_codes
    UNION SELECT location_sector, code_soort FROM type_codes
), in_sectors AS (
    FROM sector_codes JOIN parsed_records USING (code_soort)
), lines (report, sector, code_soort, item, n) AS (
    SELECT 'total', sector, '', '', count(source_row)
    FROM sector_codes LEFT JOIN register_records USING (code_soort) GROUP BY ALL
    UNION ALL SELECT 'function', sector, code_soort, code_functie, count(*) FROM in_sectors GROUP BY ALL
    UNION ALL SELECT 'province', sector, code_soort, provincie_vest, count(*) FROM in_sectors GROUP BY ALL
    UNION ALL SELECT 'status', sector, code_soort, if(dt_uit_bedrijf IS NULL, 'Active', 'Historical'), count(*)
    FROM in_sectors GROUP BY ALL
    UNION ALL SELECT 'opened', '', code_soort, coalesce(year(mixed_opened_on) // 10 * 10, -1)::VARCHAR, count(*)
    FROM parsed_records GROUP BY ALL
    UNION ALL SELECT 'closed', '', code_soort, coalesce(year(mixed_closed_on) // 10 * 10, -1)::VARCHAR, count(*)
    FROM parsed_records GROUP BY ALL
    UNION ALL SELECT 'institutions', location_sector, '', '', count(source_row)
    FROM type_codes LEFT JOIN register_records USING (code_soort) WHERE code_role = 'institution' GROUP BY ALL
    UNION ALL SELECT 'locations', '', code_soort, '', count(source_row)
    FROM type_codes LEFT JOIN register_records USING (code_soort) WHERE code_role = 'location' GROUP BY ALL
    UNION ALL SELECT 'without_locations', location_sector, '', '', count(DISTINCT [nr_administratie])
    FROM parsed_records AS institution
    ANTI JOIN (FROM parsed_records WHERE code_role = 'location') AS branch
        ON branch.nr_administratie IS NOT DISTINCT FROM institution.nr_administratie
    WHERE code_role = 'institution' GROUP BY ALL
)
FROM lines WHERE code_soort IS NOT NULL AND item IS NOT NULL
