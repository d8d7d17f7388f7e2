"""Models that impute missing data or estimate risk."""
