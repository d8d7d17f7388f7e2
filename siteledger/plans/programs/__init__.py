"""The catalogue of study programmes."""
