"""Structured Streaming jobs that keep rankings, indexes and clusters up to date."""
