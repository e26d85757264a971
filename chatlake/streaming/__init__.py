"""Structured Streaming jobs over export files and silver."""
