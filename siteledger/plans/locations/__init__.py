"""Locations: one record per sector and address, and the reports on them."""
