"""Readers and writers for CSV (files, lines and records) and Parquet tables."""
