"""Readers and writers: typed source tables, JSON file trees, raw JSON text and Parquet tables."""
