"""Structured Streaming jobs over landing folders: incremental loads and drift alerts."""
