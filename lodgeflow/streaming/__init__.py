"""Structured Streaming jobs over landed listing files."""
