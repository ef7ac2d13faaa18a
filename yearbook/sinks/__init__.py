"""Data sinks: Parquet and CSV folders, catalog tables and SQL databases."""
