"""Readers and writers for Parquet tables, CSV files, raw CSV lines, databases and incremental tables."""
