-- The register's lines and its distinct updates, with cleaned fields beside the raw ones.
-- uses: parsed_dates, stripped_texts
SELECT line.*, code.* EXCLUDE (code_soort),
    concat(street.stripped, ' ', house.stripped, ' ', suffix.stripped) AS full_address,
    replace(upper(coalesce(post.stripped, '')), ' ', '') AS postcode,
    opened.strict_day AS opened_on,
    closed.strict_day AS closed_on,
    opened.mixed_day AS mixed_opened_on,
    closed.mixed_day AS mixed_closed_on,
    began.strict_day AS record_begin,
    ended.strict_day AS record_end,
    coalesce(closed.strict_day > DATE '2025-01-21', true) AS is_active
FROM (FROM register_records UNION ALL BY NAME SELECT DISTINCT * FROM register_updates) AS line
LEFT JOIN type_codes AS code ON code.code_soort = line.code_soort
LEFT JOIN stripped_texts AS street ON street.text = naam_straat_vest
LEFT JOIN stripped_texts AS house ON house.text = nr_huis_vest
LEFT JOIN stripped_texts AS suffix ON suffix.text = nr_huis_toev_vest
LEFT JOIN stripped_texts AS post ON post.text = postcode_vest
LEFT JOIN parsed_dates AS opened ON opened.text = dt_in_bedrijf
LEFT JOIN parsed_dates AS closed ON closed.text = dt_uit_bedrijf
LEFT JOIN parsed_dates AS began ON began.text = dt_begin_record
LEFT JOIN parsed_dates AS ended ON ended.text = dt_einde_record
