-- uses: register_snapshots
FROM (
    SELECT nr_administratie,
        CASE WHEN a.source_row IS NULL THEN 'appeared' WHEN b.source_row IS NULL THEN 'disappeared' ELSE 'changed' END
            AS difference,
        difference = 'changed' AND (a.postcode <> b.postcode OR a.standard_address <> b.standard_address) AS moved,
        difference = 'changed' AND a.naam_volledig IS DISTINCT FROM b.naam_volledig AS renamed,
        difference = 'changed' AND a.code_soort IS DISTINCT FROM b.code_soort AS retyped,
        a.source_row AS row_before, b.source_row AS row_after
    FROM (FROM register_snapshots WHERE in_operation AND snapshot_day = DATE '2012-01-01') AS a
    FULL JOIN (FROM register_snapshots WHERE in_operation AND snapshot_day = DATE '2022-12-31') AS b
        USING (nr_administratie)
)
WHERE difference <> 'changed' OR moved OR renamed OR retyped
