"""Scans and sinks: Parquet tables, JSON files, partitioned writes and loads."""
