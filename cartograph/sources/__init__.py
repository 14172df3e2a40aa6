"""Readers: stored Parquet tables, legacy CSV files and folder trees, catalog tables."""
