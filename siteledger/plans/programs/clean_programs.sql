-- uses: parsed_dates
SELECT source_row, onderwijssector,
    CASE
        WHEN onderwijssector IN ('PO', 'SO') THEN 'primary'
        WHEN onderwijssector = 'VO' THEN 'secondary'
        WHEN onderwijssector IN ('MBO', 'VE') THEN 'vocational'
        WHEN onderwijssector = 'HO' THEN 'higher'
    END AS education_sector,
    CASE WHEN education_sector = 'vocational' THEN soort_opleiding_mbo ELSE onderwijstype END AS education_type,
    onderwijstype, opleidingscode, naam, omschrijving, began.strict_day AS begindatum, ended.strict_day AS einddatum,
    coalesce(ended.strict_day > DATE '2025-01-21', true) AS is_active, niveau, leerweg
FROM program_records AS program
LEFT JOIN parsed_dates AS began ON began.text = program.begindatum
LEFT JOIN parsed_dates AS ended ON ended.text = program.einddatum
