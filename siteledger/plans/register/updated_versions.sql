-- uses: parsed_lines
FROM (
    SELECT DISTINCT ON (nr_administratie, record_begin) *
    FROM parsed_lines
    WHERE nr_administratie IS NOT NULL AND record_begin IS NOT NULL
    ORDER BY issued_at DESC NULLS LAST, update_id DESC, source_row DESC
)
WHERE change_kind IS DISTINCT FROM 'delete'
