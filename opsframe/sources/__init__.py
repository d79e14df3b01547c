"""Readers and writers: Parquet tables, raw log text and exports."""
