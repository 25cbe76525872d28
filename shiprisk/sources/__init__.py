"""Readers and writers for Parquet tables, CSV feeds and exports, catalog tables and shared scratch space."""
