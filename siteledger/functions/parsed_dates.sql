-- Every date text of the inputs, with the day that it names in strict and in mixed parsing.
WITH texts AS (
    SELECT unnest([dt_in_bedrijf, dt_uit_bedrijf, dt_begin_record, dt_einde_record]) AS text FROM register_records
    UNION SELECT unnest([dt_in_bedrijf, dt_uit_bedrijf, dt_begin_record, dt_einde_record]) FROM register_updates
    UNION SELECT unnest([begindatum, einddatum, datum_laatste_wijziging]) FROM program_records
), days AS (
    SELECT text,
        CASE WHEN regexp_full_match(text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
            THEN try_strptime(text, '%d-%m-%Y')::DATE END AS calendar_day,
        CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(text, '%Y-%m-%d')::DATE ELSE calendar_day END AS any_day
    FROM texts
)
SELECT text, calendar_day,
    CASE WHEN calendar_day BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN calendar_day END AS strict_day,
    CASE WHEN any_day BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN any_day END AS mixed_day
FROM days
