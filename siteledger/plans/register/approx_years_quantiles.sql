-- uses: parsed_records
SELECT facility_label AS facility_type, is_active, records,
    min(age) FILTER (place * 10 >= records) AS p10,
    min(age) FILTER (place * 10 >= records * 5) AS p50,
    min(age) FILTER (place * 10 >= records * 9) AS p90
FROM (
    SELECT facility_label, is_active,
        round((coalesce(closed_on, DATE '2025-01-21') - opened_on) / 365.25, 1) + 0.0 AS age,
        row_number() OVER (PARTITION BY facility_label, is_active ORDER BY age) AS place,
        count(*) OVER (PARTITION BY facility_label, is_active) AS records
    FROM parsed_records
    WHERE code_role IS NOT NULL AND opened_on IS NOT NULL
)
GROUP BY ALL
