"""Structured Streaming jobs over landing folders of newly arrived files."""
