-- uses: tenancy_periods
WITH compared AS (
    SELECT standard_address, postcode, own.nr_administratie, own.opened_on, own.held_until,
        count(*) FILTER (other.opened_on <= own.opened_on AND own.opened_on < other.held_until) AS present,
        max(other.held_until) FILTER (other.opened_on < own.opened_on) AS earlier_until
    FROM tenancy_periods AS own JOIN tenancy_periods AS other USING (standard_address, postcode)
    GROUP BY ALL
), in_spells AS (
    SELECT *, max(opened_on) FILTER (coalesce(earlier_until < opened_on, true))
        OVER (PARTITION BY standard_address, postcode ORDER BY opened_on) AS spell_start
    FROM compared
)
SELECT standard_address, postcode, spell_start, nullif(max(held_until), DATE '9999-12-31') AS spell_end,
    count(*) AS tenancies, max(present) AS peak_tenancies,
    (max(opened_on - earlier_until) FILTER (opened_on = spell_start))::INT AS vacant_days_before
FROM in_spells
GROUP BY ALL
