"""Load, clean, validate, audit and update the raw register."""
