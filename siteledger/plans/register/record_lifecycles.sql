-- uses: parsed_records
WITH judged AS (
    SELECT source_row, facility_label,
        (dt_in_bedrijf IS NULL OR mixed_opened_on IS NOT NULL)
            AND (dt_uit_bedrijf IS NULL OR mixed_closed_on IS NOT NULL) AS readable,
        CASE WHEN readable THEN mixed_opened_on END AS opened,
        CASE WHEN readable THEN mixed_closed_on END AS closed
    FROM parsed_records
)
SELECT source_row,
    CASE WHEN NOT readable THEN 'Unknown' WHEN closed <= DATE '2025-01-21' THEN 'Closed' ELSE 'Active' END
        AS location_status,
    coalesce(facility_label, 'Other') AS facility_type,
    round((coalesce(closed, DATE '2025-01-21') - opened) / 365.25, 1) + 0.0 AS years_of_operation,
    year(opened) // 10 * 10 || 's' AS decade_opened,
    year(closed) // 10 * 10 || 's' AS decade_closed,
    opened || ' to ' || coalesce(closed::VARCHAR, 'Present') AS operation_period
FROM judged
