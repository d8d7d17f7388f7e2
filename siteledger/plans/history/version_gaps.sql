-- uses: record_versions
SELECT nr_administratie, record_begin AS dt_begin_record, source_row, record_end AS dt_einde_record, next_begin,
    CASE WHEN record_end IS NULL THEN 'left_open' WHEN record_end < next_begin THEN 'gap' ELSE 'overlap' END AS problem,
    abs(record_end + 1 - next_begin)::INT AS days_off
FROM (
    SELECT *, lead(record_begin) OVER (PARTITION BY nr_administratie ORDER BY record_begin) AS next_begin
    FROM record_versions
)
WHERE next_begin IS NOT NULL AND record_end + 1 IS DISTINCT FROM next_begin
