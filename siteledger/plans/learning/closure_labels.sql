-- What predict_closure returns beside the risk.
-- uses: register_snapshots
SELECT nr_administratie,
    EXISTS (
        FROM parsed_records AS line
        WHERE line.nr_administratie = operating.nr_administratie
            AND line.closed_on BETWEEN DATE '2012-01-02' AND DATE '2022-12-31'
    ) AS closed,
    if(right(split_part(nr_administratie, '-', 1), 1) IN ('0', '5'), 'test', 'train') AS data_split
FROM register_snapshots AS operating
WHERE snapshot_day = DATE '2012-01-01' AND in_operation AND code_role IS NOT NULL
