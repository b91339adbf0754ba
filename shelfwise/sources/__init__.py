"""Readers and writers: parquet tables, raw text feeds, CSV folders, SQL tables."""
