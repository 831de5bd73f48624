"""Storage backends: the file-based warehouse, an SQL database and shared scratch space."""
