"""Analyses of geocoded locations."""
