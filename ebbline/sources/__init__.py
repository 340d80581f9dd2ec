"""Readers and writers: Parquet tables, CSV exports, storage locations and merged tables."""
