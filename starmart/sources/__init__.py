"""Data sources: Parquet tables, CSV exports and file streams."""
