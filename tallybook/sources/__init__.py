"""Readers for Parquet tables, landing folders and gzip JSON files."""
