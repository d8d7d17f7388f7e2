-- uses: clean_register, clean_programs
SELECT dataset, education_sector, count(*) AS records,
    count(*) FILTER (is_active) AS active, count(*) FILTER (NOT is_active) AS historical
FROM (
    SELECT 'register' AS dataset, unnest([education_sector, 'total']) AS education_sector, is_active
    FROM clean_register
    UNION ALL SELECT 'programs', unnest([education_sector, 'total']), is_active FROM clean_programs
)
WHERE education_sector IS NOT NULL
GROUP BY ALL
