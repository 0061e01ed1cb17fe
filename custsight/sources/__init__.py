"""Readers and writers: parquet tables, uploaded delimited exports, CSV exports."""
