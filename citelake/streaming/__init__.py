"""Structured Streaming jobs that incrementally update stored tables and resume from checkpoints."""
