-- The register on the first and the last day of the reporting period.
-- uses: parsed_records
SELECT DISTINCT ON (snapshot_day, nr_administratie) *,
    coalesce(opened_on <= snapshot_day, false) AND coalesce(closed_on > snapshot_day, true) AS in_operation
FROM (SELECT *, unnest([DATE '2012-01-01', DATE '2022-12-31']) AS snapshot_day FROM parsed_records)
WHERE nr_administratie IS NOT NULL AND snapshot_day BETWEEN record_begin AND coalesce(record_end, snapshot_day)
ORDER BY record_begin DESC, source_row DESC
