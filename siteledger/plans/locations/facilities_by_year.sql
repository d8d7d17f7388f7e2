-- uses: dated_locations
SELECT education_sector, coalesce(provincie_vest, '') AS province, calendar_year,
    count(*) FILTER (year(dt_in_bedrijf) = calendar_year) AS opened,
    count(*) FILTER (year(dt_uit_bedrijf) = calendar_year) AS closed,
    count(*) FILTER (year(dt_in_bedrijf) <= calendar_year AND coalesce(year(dt_uit_bedrijf) > calendar_year, true))
        AS in_operation
FROM (SELECT *, unnest(generate_series(2012, 2022))::INT AS calendar_year FROM dated_locations)
GROUP BY ALL
