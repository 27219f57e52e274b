"""Structured Streaming jobs that keep profiles and load figures current."""
