"""Readers and writers for CSV exports, Parquet tables, published snapshots and external databases."""
