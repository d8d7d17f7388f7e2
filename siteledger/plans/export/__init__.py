"""Export map-ready files, from stored locations or end to end from the raw register."""
