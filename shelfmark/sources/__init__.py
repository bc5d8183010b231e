"""Readers and writers for text dumps, CSV files, Parquet tables and the warehouse."""
