-- uses: clean_lines
SELECT * EXCLUDE (source_row, change_kind) FROM clean_lines WHERE change_kind <> 'delete'
