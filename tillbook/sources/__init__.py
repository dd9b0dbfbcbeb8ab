"""Readers and writers for landed files, Parquet tables, the catalog and relational databases."""
