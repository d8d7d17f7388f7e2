"""Geocode locations using a gazetteer or a geocoding service."""
