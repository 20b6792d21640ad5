"""Readers for the Parquet tables, CSV exports and JSON score pages."""
