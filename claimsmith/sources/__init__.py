"""Readers and writers: landing folders of hospital CSV files, CSV and
Parquet datasets, and Parquet-backed tables with key-aware appends."""
