-- uses: described_locations, geocode_locations
SELECT described_locations.*, latitude, longitude
FROM described_locations LEFT JOIN geocode_locations USING (source_row)
