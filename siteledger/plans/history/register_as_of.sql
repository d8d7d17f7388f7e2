-- uses: register_snapshots
SELECT nr_administratie, source_row, record_begin AS dt_begin_record, code_soort, naam_volledig, full_address,
    postcode AS postcode_vest, in_operation
FROM register_snapshots
WHERE snapshot_day = DATE '2022-12-31'
