"""Readers and writers: the Parquet tables, CSV files and the raw upload lines."""
