"""Readers: Parquet tables, raw log files and exported API listings."""
