"""Readers and writers for Parquet tables, CSV files and archives, and job outputs."""
