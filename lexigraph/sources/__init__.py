"""Readers and writers for text formats, Parquet input tables and persisted result tables."""
