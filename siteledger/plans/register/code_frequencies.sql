SELECT dataset, code, count(*) AS records,
    row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, code)::INT AS frequency_rank
FROM (
    SELECT 'register' AS dataset, code_soort AS code FROM register_records
    UNION ALL SELECT 'programs', onderwijssector FROM program_records
)
WHERE code IS NOT NULL
GROUP BY dataset, code
