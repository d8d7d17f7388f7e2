-- uses: geocoded_locations
FROM geocoded_locations WHERE latitude BETWEEN 50.7 AND 53.6 AND longitude BETWEEN 3.3 AND 7.3
