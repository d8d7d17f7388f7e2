-- uses: clean_programs
SELECT onderwijssector,
    count(*) FILTER (education_sector = 'primary') AS n_primary,
    count(*) FILTER (education_sector = 'secondary') AS n_secondary,
    count(*) FILTER (education_sector = 'vocational') AS n_vocational,
    count(*) FILTER (education_sector = 'higher') AS n_higher
FROM clean_programs
WHERE education_sector IS NOT NULL
GROUP BY ALL
