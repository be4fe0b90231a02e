"""Data quality checks and cleaning for the loaded tables."""
