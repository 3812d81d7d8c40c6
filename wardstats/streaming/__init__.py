"""Continuous loading of feed files with Structured Streaming."""
