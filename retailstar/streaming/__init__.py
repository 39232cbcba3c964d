"""Structured Streaming jobs over arriving feed lines."""
