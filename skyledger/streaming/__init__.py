"""Incremental loads driven by Structured Streaming over arriving listings."""
