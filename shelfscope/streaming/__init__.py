"""Structured Streaming jobs over the hourly ticket landing files."""
