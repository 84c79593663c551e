"""Readers that load Parquet tables, zip archives and exported files into typed DataFrames."""
