"""Batch jobs that read input data, run the operators and publish tables."""
