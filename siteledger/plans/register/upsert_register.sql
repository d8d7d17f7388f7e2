-- uses: updated_versions
SELECT nr_administratie, record_begin, source_row, update_id, code_functie, code_soort, naam_volledig,
    naam_straat_vest, nr_huis_vest, nr_huis_toev_vest, postcode_vest, naam_plaats_vest, provincie_vest,
    dt_in_bedrijf, dt_uit_bedrijf, dt_begin_record, dt_einde_record, code_stand_record
FROM updated_versions
