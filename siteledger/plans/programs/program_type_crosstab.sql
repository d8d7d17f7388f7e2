-- uses: clean_programs
WITH typed AS (
    FROM clean_programs WHERE education_sector IS NOT NULL AND education_type IS NOT NULL
), cells AS (
    SELECT DISTINCT unnest((SELECT list(DISTINCT education_sector) FROM typed)) AS education_sector, education_type
    FROM typed
)
SELECT education_sector, education_type, count(source_row) AS programs, count(*) FILTER (is_active) AS active_programs
FROM cells LEFT JOIN typed USING (education_sector, education_type)
GROUP BY ALL
