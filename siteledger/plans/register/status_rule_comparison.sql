-- uses: parsed_records, record_lifecycles
SELECT if(is_active, 'Active', 'Historical') AS temporal_status, location_status,
    if(dt_uit_bedrijf IS NULL, 'Active', 'Historical') AS audit_status, count(*) AS records
FROM parsed_records JOIN record_lifecycles USING (source_row)
GROUP BY ALL
