"""Scholarly analytics on Spark: ingestion, curation, citation graph, topics, trends and search."""

__version__ = "0.1.0"
