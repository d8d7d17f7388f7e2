"""I/O for input tables, CSV files, per-sector outputs, updatable tables and hosted geocoders."""
