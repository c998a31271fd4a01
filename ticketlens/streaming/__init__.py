"""Structured Streaming jobs over the update feed and the staged table."""
