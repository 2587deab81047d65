"""Structured Streaming jobs over archive entries landing in a folder."""
