-- uses: clean_lines
SELECT * EXCLUDE (update_id, issued_at, change_kind) FROM clean_lines WHERE source_row IS NOT NULL
