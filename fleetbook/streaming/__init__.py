"""Structured Streaming jobs over the lookup log and the host change feed."""
