"""Structured Streaming jobs that process incoming footprint and edit files."""
