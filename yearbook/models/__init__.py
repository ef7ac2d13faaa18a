"""Statistical models that are fitted across all countries."""
