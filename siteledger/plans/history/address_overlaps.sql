-- uses: tenancy_periods
SELECT standard_address, postcode, own.nr_administratie, own.opened_on AS dt_in_bedrijf,
    own.closed_on AS dt_uit_bedrijf,
    count(*) FILTER (other.opened_on < own.held_until AND own.opened_on < other.held_until) - 1 AS overlapping
FROM tenancy_periods AS own JOIN tenancy_periods AS other USING (standard_address, postcode)
GROUP BY ALL
