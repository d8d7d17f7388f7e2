-- uses: build_locations
SELECT education_sector, field_name, field_value, count(*) AS locations,
    row_number() OVER (PARTITION BY education_sector, field_name ORDER BY count(*) DESC, field_value)::INT
        AS frequency_rank
FROM (
    SELECT build_locations.*, facility_label AS facility_type, if(is_active, 'Active', 'Closed') AS location_status
    FROM build_locations JOIN type_codes USING (code_soort)
)
UNPIVOT (
    field_value FOR field_name IN (location_type, function_type, temporal_status, facility_type, location_status)
)
GROUP BY education_sector, field_name, field_value
