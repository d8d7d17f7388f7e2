SELECT register_sector AS education_sector, code_soort,
    count(*) FILTER (code_functie = 'U') AS n_institution,
    count(*) FILTER (code_functie = 'D') AS n_location,
    count(*) FILTER (code_functie = 'B') AS n_board,
    count(*) FILTER (code_functie = 'O') AS n_organization,
    count(*) FILTER (code_functie = 'S') AS n_collaboration,
    count(*) FILTER (code_functie NOT IN ('U', 'D', 'B', 'O', 'S')) AS n_other
FROM register_records JOIN type_codes USING (code_soort)
WHERE code_functie IS NOT NULL
GROUP BY ALL
