"""Data sources and sinks: files, Parquet tables and the lookup service."""
