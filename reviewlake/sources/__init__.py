"""Readers and writers: Parquet tables, tab-separated text and raw multi-line dumps."""
