"""Readers and writers for edge-list text, Parquet tables, scratch tables and persisted state."""
