"""Data sources: input tables, catalogs, landed files and the statistics API."""
