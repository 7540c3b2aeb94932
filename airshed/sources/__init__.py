"""Readers and writers: input tables, JSON feeds, CSV files and keyed Parquet tables."""
