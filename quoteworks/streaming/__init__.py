"""Structured Streaming jobs over the quote topics."""
