"""Readers and writers for provider response pages, the raw zone, Parquet tables and the search index."""
