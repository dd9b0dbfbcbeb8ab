"""Data quality checks for landed files and loaded tables."""
