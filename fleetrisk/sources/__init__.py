"""Readers and writers for Parquet and CSV tables, uploaded workbooks, and incremental batch tables."""
