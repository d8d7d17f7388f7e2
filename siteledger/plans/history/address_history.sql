-- uses: record_versions
WITH numbered AS (
    SELECT nr_administratie, standard_address, postcode, record_begin,
        row_number() OVER (PARTITION BY nr_administratie ORDER BY record_begin)
            - row_number() OVER (PARTITION BY nr_administratie, standard_address, postcode ORDER BY record_begin) AS run
    FROM record_versions WHERE standard_address <> '' AND postcode <> ''
), runs AS (
    SELECT nr_administratie, standard_address, postcode, run, min(record_begin) AS valid_from, count(*) AS versions
    FROM numbered GROUP BY ALL
)
SELECT nr_administratie, (row_number() OVER in_order)::INT AS stay_no, standard_address, postcode, valid_from,
    lead(valid_from) OVER in_order AS valid_to, versions
FROM runs
WINDOW in_order AS (PARTITION BY nr_administratie ORDER BY valid_from)
