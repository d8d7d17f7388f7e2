SELECT split_part(nr_administratie, '-', 1) AS parent_number,
    arg_max(location_sector, source_row) FILTER (code_role = 'institution') AS education_sector,
    count(*) FILTER (code_role = 'institution') AS institution_records,
    count(DISTINCT nr_administratie) FILTER (code_role = 'location') AS branches,
    CASE WHEN branches = 0 THEN 'no_locations' WHEN institution_records = 0 THEN 'no_institution' ELSE 'linked' END
        AS link_status
FROM register_records JOIN type_codes USING (code_soort)
WHERE nr_administratie IS NOT NULL
GROUP BY parent_number
