-- uses: parsed_dates
WITH texts AS (
    SELECT column_name, text FROM register_records
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (dt_in_bedrijf, dt_uit_bedrijf, dt_begin_record, dt_einde_record))
    UNION ALL SELECT column_name, text FROM program_records
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (begindatum, einddatum, datum_laatste_wijziging))
)
SELECT column_name,
    count(*) FILTER (texts.text IS NULL) AS missing,
    count(strict_day) AS parsed,
    count(*) FILTER (year(calendar_day) >= 1 AND strict_day IS NULL) AS out_of_range,
    count(*) - missing - parsed - out_of_range AS invalid,
    min(strict_day) AS earliest,
    max(strict_day) AS latest
FROM texts LEFT JOIN parsed_dates USING (text)
GROUP BY column_name
