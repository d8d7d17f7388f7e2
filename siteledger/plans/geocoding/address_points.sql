-- uses: standard_forms
SELECT DISTINCT ON (postcode, standard_address) postcode, standard_address, address_id, province, latitude, longitude
FROM gazetteer JOIN standard_forms ON text = address
WHERE postcode <> '' AND standard_address <> ''
ORDER BY address_id
