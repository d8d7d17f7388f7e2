-- uses: dated_locations
WITH ages AS (
    SELECT education_sector, is_active,
        floor((if(is_active, DATE '2025-01-21', dt_uit_bedrijf) - dt_in_bedrijf) / 365.25)::INT AS age_years
    FROM dated_locations WHERE dt_in_bedrijf <= DATE '2025-01-21'
), counts AS (
    SELECT education_sector, age_years,
        sum(count(*)) OVER (PARTITION BY education_sector ORDER BY age_years DESC)::BIGINT AS at_risk,
        count(*) FILTER (NOT is_active) AS closed, count(*) FILTER (is_active) AS censored
    FROM ages GROUP BY education_sector, age_years
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY education_sector ORDER BY age_years) AS survival
FROM counts
