"""Readers and writers for input tables, monthly files, Parquet tables and CSV exports."""
